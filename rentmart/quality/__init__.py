"""Data quality checks: duplicate keys, referential integrity, parse failures and consistency."""
