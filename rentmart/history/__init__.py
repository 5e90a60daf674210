"""Change detection between extracts, and history tables that record the changes."""
