"""Batch layer: idempotent jobs that read, transform and write data and report metrics."""
