"""Idempotent batch jobs that modify a store."""
