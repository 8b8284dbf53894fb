"""Readers of raw tables and exported text, and writers of results."""
