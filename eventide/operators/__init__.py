"""Reusable DataFrame operators for event-time analytics."""
