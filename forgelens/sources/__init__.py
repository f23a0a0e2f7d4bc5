"""File I/O for archives, staged CSV, table stores and scratch space."""
