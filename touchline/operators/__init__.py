"""Domain-agnostic distributed operators that are robust to data skew."""
