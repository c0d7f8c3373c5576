"""Structured Streaming jobs that incrementally update stored results as files arrive.

Rows can arrive weeks late and must still be counted, so watermarks are opt-in. State is stored in
RocksDB or Parquet, never on the heap. Every job uses a checkpoint and keys its writes by batch ID,
so a restart neither loses nor duplicates data.
"""
