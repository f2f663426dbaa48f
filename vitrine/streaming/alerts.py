"""Incremental jobs over landed files: capture, new-listing announcements and rent-change alerts.

All three use the file stream source with a checkpoint, an available-now trigger (drain, then
stop) and sinks that tolerate a replayed micro-batch:

* :func:`capture_landing` appends rows to a Parquet folder through the file sink, whose commit
  log makes each file's rows appear exactly once however often the job is restarted;
* :func:`announce_new_listings` appends ids not yet announced to a table bucketed by id (the
  check reads only the buckets a batch touches, so a replay is harmless and cheap);
* :func:`rent_alerts` keeps the last known rent per listing in a state table bucketed by listing
  id; a batch rewrites only the buckets it touches. Each row names the batch that wrote it and holds
  the rent known before, so a replay compares with what the batch first saw, wherever it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.json import price_strings
from vitrine.operators.sequences import hour_chunks, with_previous
from vitrine.schemas import RAW_RECORD_SCHEMA
from vitrine.session import new_run_dir, written
from vitrine.sources.landing import stream_landing
from vitrine.sources.tables import append_new, buckets_for, create_bucketed_table, current_rows, input_bytes, merge_into_bucketed, rows_near


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def capture_landing(spark: SparkSession, root: str, output: str, checkpoint: str, schema: T.StructType = RAW_RECORD_SCHEMA) -> DataFrame:
    """Append the rows of landed files not yet captured to the Parquet folder ``output``."""
    stream = stream_landing(spark, root, schema)
    _drain(stream.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)


ANNOUNCEMENT_SCHEMA = "cod_anuncio string, first_file string, first_modified_at timestamp"


def _empty_table(spark: SparkSession, name: str, root: str, schema: str, key: str, buckets: int) -> None:
    if not spark.catalog.tableExists(name):
        create_bucketed_table(spark.createDataFrame([], schema), name, root, key, buckets)


def announce_new_listings(spark: SparkSession, root: str, known_keys: DataFrame, table: str, table_root: str, checkpoint: str) -> DataFrame:
    """Announce, once, each listing id of well-formed landed lines that ``known_keys`` lacks.

    The first file holding the id (by modification time, then name) is recorded with it in the
    catalog table ``table`` (data under ``table_root``), bucketed by id. The table also holds the known
    ids, without a file: they are read once a run, and a batch looks only into the buckets of its ids.
    """
    known = known_keys.select("cod_anuncio").filter(F.col("cod_anuncio").isNotNull()).distinct()
    _empty_table(spark, table, table_root, ANNOUNCEMENT_SCHEMA, "cod_anuncio", buckets_for(input_bytes(known_keys)))
    no_file = [F.lit(None).cast("string").alias("first_file"), F.lit(None).cast("timestamp").alias("first_modified_at")]
    append_new(spark, table, known.select("cod_anuncio", *no_file), "cod_anuncio", ["cod_anuncio"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.filter(F.col("corrupt_record").isNull() & F.col("cod_anuncio").isNotNull())
            .groupBy("cod_anuncio")
            .agg(F.min(F.struct("modified_at", "file_name")).alias("_first"))
            .select("cod_anuncio", F.col("_first.file_name").alias("first_file"), F.col("_first.modified_at").alias("first_modified_at"))
        )
        append_new(batch.sparkSession, table, firsts, "cod_anuncio", ["cod_anuncio"])

    _drain(stream_landing(spark, root).writeStream.foreachBatch(apply), checkpoint)
    # Batches write through the stream's own session; drop this session's cached file listing.
    spark.catalog.refreshTable(table)
    return current_rows(spark, table).filter("first_file is not null")


ALERT_SCHEMA = "cod_anuncio string, file_name string, old_aluguel string, new_aluguel string"


def initial_rents(bronze: DataFrame) -> DataFrame:
    """Known rent per listing from a bronze table: the latest row's ``aluguel`` (ties: greatest)."""
    latest = F.max_by(F.col("aluguel"), F.struct(F.col("ingestion_time"), F.col("aluguel")))
    return bronze.filter(F.col("cod_anuncio").isNotNull()).groupBy("cod_anuncio").agg(latest.alias("aluguel"))


def last_line_per_file(batch: DataFrame) -> DataFrame:
    """Per (listing, file), the rent on the key's last line in the file.

    Lines keep their file order within a scan task; the block offset orders the tasks of one file.
    """
    ordered = batch.withColumn("_pos", F.struct(F.col("_block_start"), F.monotonically_increasing_id()))
    rows = ordered.filter(F.col("corrupt_record").isNull() & F.col("cod_anuncio").isNotNull())
    return rows.groupBy("cod_anuncio", "file_name", "modified_at").agg(F.max_by(F.col("precos"), F.col("_pos")).alias("_precos")).select(
        "cod_anuncio", "file_name", "modified_at", price_strings(F.col("_precos"))[0]
    )


def rent_sequence_alerts(sightings: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts for one batch of (listing, file, rent) sightings and the new known rents.

    Sightings are ordered per listing by file modification time, then name; the first compares
    against the known rent (no alert when the listing is unknown). Null counts as a value.
    """
    in_order = with_previous(sightings, "cod_anuncio", ["modified_at", "file_name"], hour_chunks("modified_at"), ["aluguel"])
    seeded = in_order.join(known.select("cod_anuncio", F.col("aluguel").alias("_known"), F.lit(True).alias("_has")), "cod_anuncio", "left")
    old = F.when(F.col("prev_exists"), F.col("prev_aluguel")).otherwise(F.col("_known"))
    comparable = F.col("prev_exists") | F.coalesce("_has", F.lit(False))
    alerts = seeded.filter(comparable & ~old.eqNullSafe(F.col("aluguel"))).select(
        "cod_anuncio", "file_name", old.alias("old_aluguel"), F.col("aluguel").alias("new_aluguel")
    )
    latest = sightings.groupBy("cod_anuncio").agg(F.max_by("aluguel", F.struct("modified_at", "file_name")).alias("aluguel"))
    return alerts, latest


def create_rent_state(bronze: DataFrame, table: str, root: str, buckets: int) -> None:
    """The state table from the rents in ``bronze``: ``before`` is null for listings not known before
    ``batch`` wrote their row."""
    none = [F.lit(None).cast("string").alias("batch"), F.lit(None).cast("struct<aluguel:string>").alias("before")]
    create_bucketed_table(initial_rents(bronze).select("cod_anuncio", "aluguel", *none), table, root, "cod_anuncio", buckets)


def apply_rents(sightings: DataFrame, batch: str, state_table: str, alerts_table: str, tables_root: str) -> None:
    """Write the alerts of one batch of sightings and the rents it leaves; repeating it changes nothing."""
    session = sightings.sparkSession
    before = F.when(F.col("batch").eqNullSafe(F.lit(batch)), F.col("before")).otherwise(F.struct("aluguel"))
    state = rows_near(session, state_table, sightings, "cod_anuncio").select("cod_anuncio", before.alias("before"))
    known = state.filter("before is not null")
    alerts, latest = rent_sequence_alerts(sightings, known.select("cod_anuncio", "before.aluguel"))
    append_new(session, alerts_table, alerts, "cod_anuncio", ["cod_anuncio", "file_name"])

    def replace(target: DataFrame, src: DataFrame) -> DataFrame:
        return target.join(src.select("cod_anuncio"), "cod_anuncio", "left_anti").unionByName(src)

    left = latest.join(known, "cod_anuncio", "left").select("cod_anuncio", "aluguel", F.lit(batch).alias("batch"), "before")
    merge_into_bucketed(session, state_table, f"{tables_root}/state", left, "cod_anuncio", replace)


def rent_alerts(spark: SparkSession, root: str, bronze: DataFrame, state_table: str, alerts_table: str, tables_root: str, checkpoint: str) -> DataFrame:
    """Alert whenever a listing's rent in a newly landed file differs from the last one known.

    The known rents start from ``bronze`` and live in the catalog table ``state_table``; alerts go
    to ``alerts_table``. Both are bucketed by listing id, with data under ``tables_root``.
    """
    buckets = buckets_for(input_bytes(bronze))
    if not spark.catalog.tableExists(state_table):
        create_rent_state(bronze, state_table, f"{tables_root}/state", buckets)
    _empty_table(spark, alerts_table, f"{tables_root}/alerts", ALERT_SCHEMA, "cod_anuncio", buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sightings = written(last_line_per_file(batch), f"{new_run_dir(batch.sparkSession, 'rent-alerts')}/sightings")
        apply_rents(sightings, f"{checkpoint}#{batch_id}", state_table, alerts_table, tables_root)

    stream = stream_landing(spark, root, with_block_start=True)
    _drain(stream.writeStream.foreachBatch(apply), checkpoint)
    # Batches write through the stream's own session; drop this session's cached file listings.
    spark.catalog.refreshTable(alerts_table)
    spark.catalog.refreshTable(state_table)
    return current_rows(spark, alerts_table)


def known_rents(spark: SparkSession, state_table: str) -> DataFrame:
    """The state table's known rent per listing."""
    spark.catalog.refreshTable(state_table)
    return current_rows(spark, state_table).select("cod_anuncio", "aluguel")
