"""The shop's business rules: orders, status events, customers and countries."""
