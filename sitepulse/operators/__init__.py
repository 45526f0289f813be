"""Batch operators: decoding, site metrics, lateness, snapshots, running aggregates."""
