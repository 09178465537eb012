"""Readers and writers: Parquet tables, saved pages, CSV, the Spark catalog and JDBC databases."""
