"""Structured Streaming jobs that incrementally update warehouse tables.

Corrections must be applied no matter how late they arrive, so no job uses a watermark. State is kept in
tables rather than a state store, and replaying a micro-batch is idempotent.
"""
