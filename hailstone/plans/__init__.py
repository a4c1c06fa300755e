"""End-to-end pipelines that ingest landed files, build and test the warehouse, and publish reports."""
