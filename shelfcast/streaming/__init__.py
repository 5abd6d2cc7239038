"""Incremental loads: keyed current-state tables merged per batch or micro-batch."""
