"""millrace: change-data-capture and manufacturing-event analytics on Spark.

The package turns a topic of database change envelopes into clean, typed machine
events, lands them in a Parquet lake, checks tables against their keys and the event
contract, maintains production orders, and builds marts over events and orders.

Layout:

- ``functions``: Column expressions (strict JSON typing, event normalisation).
- ``operators``: DataFrame -> DataFrame building blocks shared by batch and streaming.
- ``sources``: table and topic readers and writers.
- ``streaming``: the long-running Structured Streaming jobs.
- ``plans``: named jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
