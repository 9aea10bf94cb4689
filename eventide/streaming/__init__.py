"""Structured Streaming forms of the jobs that run continuously over a topic or landing folder."""
