"""Batch jobs, organized by domain.

Each package has DataFrame transformations, entry points that take paths, and a ``queries`` module
that runs them against a data directory through functions taking ``(spark, data_dir)``.
"""
