"""Readers for the feed's tables and streams."""
