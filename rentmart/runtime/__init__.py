"""Runtime utilities for all jobs: sessions, file access, scratch space and parallel writes."""
