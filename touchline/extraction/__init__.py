"""Extract fixtures, links, venues, lineups, statistics and shots from saved web pages."""
