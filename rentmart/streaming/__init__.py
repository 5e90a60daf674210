"""Streaming tables updated incrementally from incoming extracts and the mobile-money feed."""
