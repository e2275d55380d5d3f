"""Column expressions: JSON, time, identifiers, text and rule conditions."""
