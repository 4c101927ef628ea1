"""Structured Streaming jobs over extract files as they land: an append-only staging load,
status counts kept as streaming state, and micro-batch upserts of the customer dimension and
the reservation fact. Every job records its progress in a checkpoint folder and writes each
micro-batch idempotently, so a stop and restart neither loses nor repeats a row."""
