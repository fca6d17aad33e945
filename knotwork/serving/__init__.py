"""Serving tables for search, ranking and display."""
