"""Jobs: the ingest, the catalog build, exports and the named queries."""
