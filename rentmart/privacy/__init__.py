"""Personal data (PII) protection: pseudonymization, and erasure after the retention period."""
