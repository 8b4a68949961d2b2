"""Batch jobs that write to a warehouse or a folder and can be retried safely."""
