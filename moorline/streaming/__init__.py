"""Structured Streaming jobs: continuous ingest, voyages and speed stays."""
