"""Sources and sinks: declared schemas, validated ingest, feature store, CSV."""
