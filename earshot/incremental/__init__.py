"""Persisted tables that are updated incrementally, one batch at a time.

Every job takes an increasing ``version`` for each batch and computes its changes from the table
snapshots before that version. Reapplying a batch is therefore idempotent, even after a failure
between two of its writes.
"""
