"""Readers and writers for input tables, CSV, job outputs, versioned tables and scratch storage."""
