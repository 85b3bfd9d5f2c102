"""Flows: incremental streaming queries that write new data exactly once and then stop."""
