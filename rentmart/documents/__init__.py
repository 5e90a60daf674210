"""Tenancy documents: payload decoding, duplicate detection and chunking for warehouse storage."""
