"""logsift: Spark-native analytics for security logs.

The library turns raw user-activity logs, network-flow captures and gateway
request messages into analysis tables with composable ``DataFrame -> DataFrame``
operators:

* ``logsift.operators`` - the relational building blocks (labelling, ordered
  sequences, chunking, sliding windows, flow cleaning, rebalancing, metrics,
  models, request validation and table edits).
* ``logsift.functions`` - column expressions shared by the operators.
* ``logsift.sources`` - declared-schema readers and writers.
* ``logsift.plans`` - end-to-end jobs that take ``(spark, data_dir)``.
* ``logsift.streaming`` - Structured Streaming ingestion of request messages.
"""

__version__ = "0.1.0"
