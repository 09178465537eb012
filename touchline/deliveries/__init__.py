"""Ingestion of league CSV deliveries: parsing, type casting, validation and loading of valid records."""
