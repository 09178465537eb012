"""Column expressions for type parsing, CSV handling, football rules, name normalization and probabilities."""
