"""Batch jobs that maintain stored tables. Each is idempotent, so reruns do not create duplicate rows."""
