"""Jobs that modify the stored tables: ingest, publish and maintenance."""
