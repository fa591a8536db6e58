"""Structured Streaming jobs over the raw tables: the scheduled cycle and the live monitors."""
