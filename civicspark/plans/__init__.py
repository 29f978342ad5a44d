"""Idempotent jobs that combine operators with warehouse reads and writes."""
