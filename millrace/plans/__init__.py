"""Named jobs over a folder of plant tables: each is ``(spark, base_dir) -> DataFrame``.

``base_dir`` holds one Parquet table per name (``machines.parquet``,
``raw_changes.parquet``, ...). Jobs that write (lakes, snapshots, topics) put their
output in a new folder under the session's checkpoint root and return what they wrote,
read back.
"""
