"""Load new matches, new fixtures and corrected scores from saved pages into the stored tables."""
