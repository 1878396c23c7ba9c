"""Readers for raw feeds and typed tables, and the store for job output."""
