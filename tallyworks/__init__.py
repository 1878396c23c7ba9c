"""Retail, code-activity and keyed-list analytics on PySpark.

``sources`` reads and writes data, ``functions`` builds column expressions, ``operators`` provides
generic DataFrame algorithms, and ``plans`` and ``streaming`` combine them into batch and streaming
jobs.
"""

__version__ = "0.1.0"
