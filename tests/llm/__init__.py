"""Tests for the training text preprocessing operators. All texts, pages and chats are synthetic."""
