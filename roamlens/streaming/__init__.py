"""Structured Streaming jobs that consume daily partitions and incrementally update tables."""
