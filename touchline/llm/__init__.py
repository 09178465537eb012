"""Prepare web text for language model training: archive parsing, extraction, filtering, deduplication and mixing."""
