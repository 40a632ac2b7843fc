"""Sources and sinks: table readers, landing-text ingest, extracts and writers."""
