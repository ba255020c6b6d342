"""Batch jobs. Each reads its inputs, writes its result and returns the stored rows.

All jobs are idempotent: they can be restarted or rerun without losing or duplicating rows.
"""
