"""Shared test helpers for building extract stores and comparing results."""
