"""Readers and storage for the source system's raw CSV extracts."""
