"""Structured Streaming jobs that incrementally update tables from the point-of-sale (POS) feed and incoming exports.

POS terminals can send or redeliver lines weeks late, and every line must still be counted exactly once. These jobs
therefore set no watermark: their state is stored in RocksDB or in tables on shared storage, and never expires.
"""
