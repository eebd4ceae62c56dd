"""Persisted tables that are updated incrementally, one batch at a time.

A batch writes only its changes. Each table has a single writer, and reprocessing a batch is idempotent.
"""
