"""Export stored tables to the Spark catalog, relational databases and CSV."""
