"""Batch jobs: ingestion, denylist maintenance, backfills, audits and reports."""
