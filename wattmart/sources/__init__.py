"""Readers and writers: input tables, CSV files, paginated API responses, snapshots and warehouse tables."""
