"""Incremental processing of report lines as they arrive."""
