"""Multi-stage pipelines, from fetched pages to the warehouse."""
