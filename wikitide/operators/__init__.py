"""DataFrame -> DataFrame operators: ingest, counters, analytics, sketches, model."""
