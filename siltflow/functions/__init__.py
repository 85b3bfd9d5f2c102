"""Column expressions for parsing timestamps, numbers and JSON lines from dirty string data."""
