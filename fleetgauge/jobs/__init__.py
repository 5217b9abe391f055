"""Batch jobs that handle I/O and reporting. Each is safe to rerun after an interruption."""
