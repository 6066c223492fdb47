"""Readers and writers for tables, landing files, exports and scratch storage."""
