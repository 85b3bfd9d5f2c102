"""Generic DataFrame operators, independent of the shop domain."""
