"""Jobs that ingest facility files and feed responses into snapshots and typed raw tables."""
