"""I/O utilities for reading source tables and landed files, and for publishing tables."""
