"""Readers of raw responses and stored tables, and table writers."""
