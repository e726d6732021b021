"""Jobs that ingest policy feeds from their sources into their sinks."""
