"""Dataset definitions and refresh logic."""
