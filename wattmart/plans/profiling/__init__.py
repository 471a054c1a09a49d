"""Jobs that profile the landed source data before any cleaning."""
