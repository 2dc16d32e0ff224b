"""Batch jobs that chain sources, operators and sinks, and keep stored tables up to date."""
