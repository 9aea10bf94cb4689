"""Readers, parsers and writers for the activity logs."""
