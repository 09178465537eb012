"""Analyses beyond the standard reports: results and form, players, finances, ratings and networks."""
