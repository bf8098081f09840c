"""Payment ingestion: decode, count and validate records from the source feeds."""
