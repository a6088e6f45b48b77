"""Sources and sinks: bronze table contracts, reading, incremental ingest."""
