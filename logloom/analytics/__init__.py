"""Reports on requests, traces and ingestion health."""
