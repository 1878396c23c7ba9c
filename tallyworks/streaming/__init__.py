"""Structured Streaming jobs that incrementally update stored tables.

Results do not depend on arrival order or batch boundaries. Rows may arrive arbitrarily late,
so no job sets a watermark; state is stored in RocksDB or in the output tables themselves.
"""
