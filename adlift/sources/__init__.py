"""Readers and writers of the report, mail and landing tables."""
