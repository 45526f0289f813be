"""sitepulse: sales-dashboard, student-feed and word-count pipelines on Spark.

The library turns raw topic records (JSON message values with their topic
partition, offset and broker time) into typed tables and live metrics:

* ``operators`` hold the batch building blocks (decoding, site metrics, the
  late-line rule of the event-time dashboard, refresh snapshots, running
  aggregates, sorting, tokenising, JSON encoding).
* ``streaming`` runs the same logic as Structured Streaming jobs with
  checkpoints, watermarks and replay-safe sinks.
* ``plans`` wires the operators into named queries over a folder of tables.
* ``jobs`` runs the jobs end to end against live sources and sinks.
"""
