"""Landed files streamed into a raw table that gains a column whenever files bring a new key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.json import is_json_object
from vitrine.sources.landing import load_schema, stream_lines, widen_schema

# The table's own columns, beside one per key.
FILE_COL, CORRUPT_COL, BATCH_COL = "_landed_file", "_corrupt_line", "_batch"


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Keys that differ only in case are different columns."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _new_fields(lines: DataFrame, known: list[str]) -> list[T.StructField]:
    """Text fields for the keys of complete records that are not ``known``, with their first file."""
    keys = lines.filter(is_json_object(F.col("line"))).select(
        F.explode(F.json_object_keys(F.trim("line"))).alias("key"), F.struct("modified_at", "file_name").alias("at")
    )
    first = keys.filter(~F.col("key").isin(known)).groupBy("key").agg(F.min("at")["file_name"].alias("file")).orderBy("key")
    return [T.StructField(r.key, T.StringType(), metadata={"first_file": r.file}) for r in first.collect()]


def _publish(spark: SparkSession, rows: DataFrame, fields: list[str], table: str, root: str, batch_id: int) -> None:
    """Write a batch and make it part of the table in one step, by adding its partition."""
    location = f"{root}/{uuid.uuid4().hex}"
    rows.write.parquet(location)
    if not spark.catalog.tableExists(table):
        own = ", ".join(f"{c} string" for c in (FILE_COL, CORRUPT_COL))
        spark.sql(f"CREATE TABLE {table} ({own}, {BATCH_COL} bigint) USING parquet PARTITIONED BY ({BATCH_COL}) LOCATION '{root}'")
    added = [f"{_quoted(f)} string" for f in fields if f not in spark.table(table).columns]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION ({BATCH_COL}={batch_id}) LOCATION '{location}'")


def capture_growing(spark: SparkSession, landing_root: str, table: str, table_root: str, schema_location: str, checkpoint: str) -> None:
    """Append the lines of landed files not read before to ``table``; stop when drained.

    The columns come from the schema kept at ``schema_location``. A key that it lacks is added to it, and
    to the table, before the batch that brings the key is written; earlier rows are null there. Malformed
    lines stay in the table as text. A repeated batch is skipped. A table with keys that differ only in
    case has to be read under :func:`exact_names`.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if session.catalog.tableExists(table) and session.sql(f"SHOW PARTITIONS {table}").filter(F.col("partition") == f"{BATCH_COL}={batch_id}").count():
            return
        schema = load_schema(session, schema_location) or T.StructType()
        new = _new_fields(batch, schema.fieldNames())
        if new:
            schema = T.StructType([*schema.fields, *new])
            widen_schema(session, schema, schema_location)
        whole = is_json_object(F.col("line"))
        parsed = batch.select("file_name", "line", whole.alias("whole"), F.when(whole, F.from_json("line", "map<string,string>")).alias("record"))
        fields = [F.try_element_at("record", F.lit(n)).alias(n) for n in schema.fieldNames()]
        rows = parsed.select(F.col("file_name").alias(FILE_COL), F.when(~F.col("whole"), F.col("line")).alias(CORRUPT_COL), *fields)
        _publish(session, rows, schema.fieldNames(), table, table_root, batch_id)

    with exact_names(spark):
        stream = stream_lines(spark, landing_root)
        stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def field_report(spark: SparkSession, table: str, schema_location: str) -> DataFrame:
    """``field_name, first_file, n_values`` of every key that became a column."""
    schema = load_schema(spark, schema_location) or T.StructType()
    rows = []
    if schema.fields:
        with exact_names(spark):
            counts = spark.table(table).agg(*[F.count(_quoted(n)) for n in schema.fieldNames()]).first()
        rows = [(f.name, f.metadata["first_file"], n) for f, n in zip(schema.fields, counts, strict=True)]
    return spark.createDataFrame(rows, "field_name string, first_file string, n_values bigint")
