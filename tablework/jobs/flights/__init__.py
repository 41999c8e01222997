"""Flight jobs: ingestion, reports, streaming updates and delay models."""
