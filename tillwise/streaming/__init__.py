"""Structured Streaming jobs. No result depends on batching, order, redeliveries or restarts."""
