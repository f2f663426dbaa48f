"""Spark jobs that turn stored classifieds pages and landed JSON Lines files into listing tables.

Layers:

* ``sources``   -- readers and writers: landed JSON Lines files, catalog tables, run directories.
* ``functions`` -- column expressions (field rules, JSON flattening, money and dates) and the one
  Arrow-batched HTML scan that runs on executors.
* ``operators`` -- DataFrame-to-DataFrame steps: pagination, extraction, dedup, upsert, silver and
  gold layers, history, quality reports, similarity and the rent model.
* ``plans``     -- runnable jobs ``(spark, data_dir) -> DataFrame`` over a folder of tables.
* ``streaming`` -- incremental loads and alerts with Structured Streaming.
"""

__version__ = "0.1.0"
