"""Batch jobs that write outputs: ingestion, order merge, report stage, model run, dashboard refresh, CSV export."""
