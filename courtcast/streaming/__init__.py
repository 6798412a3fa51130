"""Structured Streaming jobs that incrementally update the tables in a namespace.

Each job takes a streaming DataFrame and returns a writer that is ready to start, so the caller
chooses the source and trigger. No job sets a watermark: results can be corrected years later, so
late data is never dropped. Each batch is applied exactly once, even across restarts.
"""
