"""Readers and writers for input feeds, broker streams, CSV exports, versioned tables and scratch space."""
