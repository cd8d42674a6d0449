"""Incremental jobs: bronze ingest, silver/quarantine routing, gold tracking, full passes."""
