"""Replay-safe sinks: per-batch folders, a versioned key-value store, JDBC, text logs."""
