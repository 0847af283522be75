"""Topic sources and ingest: message identity, CSV lines, framed Avro, wide-column cells."""
