"""Structured Streaming jobs that update stored results as files arrive in a raw table.

Each job stores its checkpoint and results under one ``folder`` and can be stopped at any time.
Restarting with the same folder preserves exactly-once semantics. No job uses a watermark, so
late data is never dropped.
"""
