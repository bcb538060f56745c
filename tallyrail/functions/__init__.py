"""Column expressions for JSON parsing and serialization, type conversion and date/time handling."""
