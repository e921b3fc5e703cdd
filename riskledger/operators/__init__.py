"""Generic DataFrame operators that take column names and contain no credit domain logic."""
