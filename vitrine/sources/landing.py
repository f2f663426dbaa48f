"""Landed JSON Lines files: batch scan, streaming scan, schema capture and the run-directory sink.

Every record field is declared as text (see :mod:`vitrine.schemas`), so no inference pass runs and
objects, lists and the ``"N/A"`` sentinel share a column as their JSON text. A line that is not
one JSON object is kept, with its text in ``corrupt_record`` and every field null.
"""

from __future__ import annotations

import json
import os
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.json import complete_object, is_json_object, line_elements
from vitrine.schemas import CORRUPT_FIELD, RAW_RECORD_SCHEMA, RECORD_FIELDS

# A stream never skips a landed file for being old: files can land with a modification time weeks
# older than the previous run. The file source wants a duration; a century is "never".
NEVER_TOO_OLD = "36500d"


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    if parsed.scheme and len(parsed.scheme) > 1:
        path = parsed.path
    else:
        path = os.path.abspath(root)
    return path.rstrip("/")


def relative_file_name(file_path: Column, root: str) -> Column:
    """Name of a scanned file relative to the landing root, percent-decoding undone.

    Scan metadata gives a URI (``file:/land/raw/imoveis_2025-01-07%2007:41:28-03:00.jsonl``);
    the result is ``raw/imoveis_2025-01-07 07:41:28-03:00.jsonl``.
    """
    path = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    prefix = _root_path(root) + "/"
    return F.when(
        F.startswith(decoded, F.lit(prefix)), F.substring(decoded, len(prefix) + 1, 1 << 30)
    ).otherwise(decoded)


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    if CORRUPT_FIELD in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])


def read_landing(spark: SparkSession, root: str, schema: T.StructType = RAW_RECORD_SCHEMA) -> DataFrame:
    """Batch scan of every landed file below ``root`` (nested folders included).

    Columns: ``file_name`` (relative to root), ``modified_at`` (file modification time), then the
    declared record fields and ``corrupt_record``.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    return _with_records(lines, root, schema)


def _located(lines: DataFrame, root: str, with_block_start: bool = False) -> DataFrame:
    extra = [F.col("_metadata.file_block_start").alias("_block_start")] if with_block_start else []
    return lines.select(
        relative_file_name(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *extra,
        F.col("value").alias("_line"),
    )


def _with_records(lines: DataFrame, root: str, schema: T.StructType, with_block_start: bool = False) -> DataFrame:
    return parse_landed_lines(_located(lines, root, with_block_start), schema, "_line").drop("_line")


def _stream_text(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFileAge", NEVER_TOO_OLD)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(root)


def stream_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``file_name, modified_at, line`` of landed files not yet recorded in the consuming query's
    checkpoint, oldest first."""
    return _located(_stream_text(spark, root, max_files_per_trigger), root).withColumnRenamed("_line", "line")


def stream_landing(
    spark: SparkSession,
    root: str,
    schema: T.StructType = RAW_RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
    with_block_start: bool = False,
) -> DataFrame:
    """Streaming scan of landed files not yet recorded in the consuming query's checkpoint.

    The schema is declared (or loaded with :func:`load_schema`); no per-run inference.
    Files are taken oldest modification time first and are never skipped for age.
    ``with_block_start`` adds ``_block_start``, the byte offset of the file block a row came from.
    """
    return _with_records(_stream_text(spark, root, max_files_per_trigger), root, schema, with_block_start)


def parse_landed_lines(lines: DataFrame, schema: T.StructType = RAW_RECORD_SCHEMA, line_col: str = "line") -> DataFrame:
    """Parse a column of raw JSON Lines text; scans and streams of files use the same rule.

    Keeps every input column and adds the declared fields and ``corrupt_record``: the text of a line
    that is not one complete JSON object, blank lines included, whose fields are all null.
    """
    schema = with_corrupt_column(schema)
    names = [n for n in schema.fieldNames() if n != CORRUPT_FIELD]
    line = F.col(line_col)
    elements = line_elements(line, ",".join(f"`{n}`:string" for n in names))
    # Unfolding the parsed line through a one-element generator keeps it a single parse: a later
    # filter on its fields (say, well-formed lines only) cannot be pushed below it and re-parse
    # every line.
    parsed = lines.select(*lines.columns, F.explode(F.array(elements)).alias("_parsed"))
    whole = complete_object(F.col("_parsed"), line)
    fields = {n: F.when(whole, F.get("_parsed", F.lit(0))[n]).alias(n) for n in names}
    fields[CORRUPT_FIELD] = F.when(~whole, line).alias(CORRUPT_FIELD)
    return parsed.select(*lines.columns, *[fields[n] for n in schema.fieldNames()])


def top_level_fields(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top-level keys of the well-formed landed records, each widened to ``string``.

    Keys are gathered with ``json_object_keys`` across executors (no driver-side parsing), so the
    work grows with the files and malformed lines add nothing.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    return lines_top_level_fields(text, "value")


def lines_top_level_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct top-level keys of the well-formed JSON objects in a text column."""
    keys = F.json_object_keys(F.trim(F.col(line_col)))
    return (
        lines.filter(is_json_object(F.col(line_col)))
        .select(F.explode(keys).alias("field_name"))
        .distinct()
        .select("field_name", F.lit("string").alias("data_type"))
    )


def save_schema(spark: SparkSession, fields: DataFrame, schema_location: str) -> T.StructType:
    """Write the captured field list to ``schema_location`` and return it as a text-only schema.

    The field list is tiny (one row per distinct key), so it is gathered on the driver.
    """
    names = sorted(r["field_name"] for r in fields.select("field_name").collect())
    ordered = [n for n in RECORD_FIELDS if n in names] + [n for n in names if n not in RECORD_FIELDS]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ordered])
    spark.createDataFrame([(schema.json(),)], "schema_json string").coalesce(1).write.mode(
        "errorifexists"
    ).text(schema_location)
    return schema


def load_schema(spark: SparkSession, schema_location: str) -> T.StructType | None:
    """Schema saved by :func:`save_schema`, or None when nothing is saved there yet.

    Kept schemas only grow (:func:`widen_schema`), so the one with most fields is the latest.
    """
    try:
        rows = spark.read.text(schema_location).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not rows:
        return None
    return max((T.StructType.fromJson(json.loads(r["value"])) for r in rows), key=len)


def widen_schema(spark: SparkSession, schema: T.StructType, schema_location: str) -> None:
    """Keep ``schema``, which has all fields of the one kept so far and more."""
    spark.createDataFrame([(schema.json(),)], "schema_json string").coalesce(1).write.mode("append").text(schema_location)


def keep_schema(spark: SparkSession, fields: DataFrame, schema_location: str) -> T.StructType:
    """The schema saved at ``schema_location``; derived from ``fields`` and saved on first use.

    Later runs reuse the saved schema without looking at the data again, so a stream's columns do
    not change when a new file brings a new key.
    """
    saved = load_schema(spark, schema_location)
    if saved is not None:
        return saved
    return save_schema(spark, fields, schema_location)


def infer_and_keep_schema(spark: SparkSession, root: str, schema_location: str) -> T.StructType:
    """The landing schema for a stream over ``root``: reuse the saved one, else derive and save."""
    return keep_schema(spark, top_level_fields(spark, root), schema_location)


def landed_json_value(typed: Column, sentinel_when_null: bool = True) -> Column:
    """A map or list as a JSON value for writing; the string N/A (or omitted) when null."""
    value = F.parse_json(F.to_json(typed))
    if sentinel_when_null:
        return F.coalesce(value, F.parse_json(F.lit('"N/A"')))
    return value


def land_records(records: DataFrame, root: str, run_col: str = "run_dir") -> None:
    """Write records as UTF-8 JSON Lines, one directory per run (``<run_col>=<name>``), one file each.

    Records are grouped by run before writing so that each run lands as one file, as a crawler
    would write it. Non-ASCII text is written unescaped. Works on any Hadoop filesystem URI.
    """
    (
        records.repartition(run_col)
        .write.mode("append")
        .partitionBy(run_col)
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", "true")
        .json(root)
    )


def run_folder(root: str, run_col: str, run_name: str) -> str:
    """Folder of one landed run written by :func:`land_records`."""
    return f"{root.rstrip('/')}/{run_col}={run_name}"


def set_run_times(
    spark: SparkSession, root: str, run_times: list[tuple[str, object]], run_col: str = "run_dir", threads: int = 16
) -> int:
    """Give the files of each landed run a modification time (e.g. the crawl's finish time).

    Streams take files oldest first, so this makes a replay of historical crawls process them in
    crawl order. It touches file metadata only (one list per run, one call per file), spread over
    a pool of threads; filesystems without settable times (some object stores) keep their write
    times. Returns the number of files updated.
    """
    from concurrent.futures import ThreadPoolExecutor

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def stamp_run(item) -> int:
        run_name, when = item
        if when is None:
            return 0
        millis = int(when.timestamp() * 1000)
        folder = jvm.org.apache.hadoop.fs.Path(run_folder(root, run_col, run_name))
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return 0
        done = 0
        for status in fs.listStatus(folder):
            if status.isFile():
                try:
                    fs.setTimes(status.getPath(), millis, -1)
                    done += 1
                except Exception:
                    # The filesystem cannot set times; the file keeps its write time.
                    return done
        return done

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return sum(pool.map(stamp_run, run_times))
