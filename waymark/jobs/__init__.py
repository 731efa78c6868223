"""Batch jobs that read files or stored tables and publish their results."""
