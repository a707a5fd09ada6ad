"""Structured Streaming jobs that incrementally update tables as leave records and files arrive.

The jobs do not use watermarks, because leave records that arrive months late must still be processed.
"""
