"""Batch jobs, organized into one package per domain."""
