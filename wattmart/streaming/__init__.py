"""Structured Streaming jobs that incrementally update warehouse tables as files land.

Each job processes the available data and stops. When restarted with the same output directory, it resumes from
its checkpoint. Late records are always accepted, so there are no watermarks. Instead, every micro-batch is
merged with an idempotent, order-independent rule, which also makes replays safe.
"""
