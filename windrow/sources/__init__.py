"""I/O for input tables, outputs, dumps and shared scratch space."""
