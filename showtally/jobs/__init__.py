"""Batch jobs that keep the stored reports up to date.

Each job validates its inputs before writing and is idempotent, so it is safe to rerun after an interruption.
No job reads the system clock: the date comes from the export or from an argument.
"""
