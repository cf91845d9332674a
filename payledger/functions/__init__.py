"""Column-level functions: money text, strings, business days, identifiers and JSON."""
