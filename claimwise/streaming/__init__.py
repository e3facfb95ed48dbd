"""Structured Streaming jobs.

Sources are message topics (Kafka) or folders of files with the same record
envelope (``key, value, topic, partition, offset, timestamp``).  Every query
keeps a checkpoint; file sinks commit through their own log and foreachBatch
sinks write one folder per batch id, so a restarted or retried batch never
leaves its output twice.
"""
