"""Continuous jobs on Structured Streaming with ``foreachBatch`` sinks."""
