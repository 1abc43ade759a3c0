"""Idempotent batch jobs that read input files and write tables."""
