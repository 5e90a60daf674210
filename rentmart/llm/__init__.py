"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library imports this package.
"""
