"""Idempotent jobs that validate the raw feeds and load them into stored tables."""
