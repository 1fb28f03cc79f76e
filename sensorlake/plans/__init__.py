"""The batch jobs: registry load, readings ingest, report publishing and their variants."""
