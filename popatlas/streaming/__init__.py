"""Structured Streaming jobs that incrementally update tables from edits and map requests.

Each call processes all available input files and then returns the table. Calling a job again with the
same ``output`` resumes from its checkpoint. Late data is never dropped, so there is no watermark and
state grows with the number of distinct keys; use the RocksDB state store for large streams.
"""
