"""Catalog tables: reading inputs, replacing a table, and key-bucketed tables for merges.

Tables are external Parquet tables at explicit locations under a shared folder. A merge never
overwrites the files it reads: it writes the touched buckets to a new folder and then points those
partitions at it, so a failure part-way leaves the previous files intact and readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def overwrite_table(df: DataFrame, name: str, table_root: str) -> DataFrame:
    """Create or replace table ``name`` with ``df``'s rows and schema.

    The rows go to a fresh folder below ``table_root`` and the table is then (re)created over it,
    so earlier data is replaced in the catalog without deleting any files.
    """
    spark = df.sparkSession
    location = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


# Key-hash buckets: a delivery rewrites only the buckets its keys fall in. The partition value also tells
# which rewrite wrote the bucket: bucket + buckets * rewrite. The highest value of a bucket holds its rows.
BUCKET_COL = "key_bucket"
DEFAULT_BUCKETS = 64
# Sizing rule for new tables: at most this many bytes of input per bucket. A merge rewrites whole
# buckets, so larger ones cost more per delivery and smaller ones more catalog entries.
BYTES_PER_BUCKET = 256 << 20
# So many partitions still fit one catalog statement; buckets of larger tables hold more bytes.
MAX_BUCKETS = 4096


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (a storage metadata call per path)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def buckets_for(size_bytes: int) -> int:
    """Bucket count for a table of about ``size_bytes``: ~256 MB per bucket, power of two, ``MAX_BUCKETS`` at most."""
    wanted = max(1, -(-size_bytes // BYTES_PER_BUCKET))
    return min(MAX_BUCKETS, 1 << (wanted - 1).bit_length())


def input_bytes(df: DataFrame) -> int:
    """Size of the files a DataFrame reads (0 when it reads none)."""
    files = df.inputFiles()
    return stored_bytes(df.sparkSession, files) if files else 0


def key_bucket(key, buckets: int = DEFAULT_BUCKETS):
    """Bucket of a key: ``pmod(xxhash64(key), buckets)`` (null keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def _write_buckets(df: DataFrame, table_root: str) -> str:
    location = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    # Rebalancing by bucket lets adaptive execution split a bucket that holds a hot key into
    # several files and merge small ones, instead of one task per bucket.
    df.hint("rebalance", BUCKET_COL).write.mode("errorifexists").partitionBy(BUCKET_COL).parquet(location)
    return location


def create_bucketed_table(df: DataFrame, name: str, table_root: str, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Create or replace ``name`` from ``df``, partitioned by the key's hash bucket."""
    spark = df.sparkSession
    rows = df.withColumn(BUCKET_COL, key_bucket(df[key], buckets))
    location = _write_buckets(rows, table_root)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({BUCKET_COL}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('vitrine.buckets' = '{buckets}')")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def table_buckets(spark: SparkSession, name: str) -> int:
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row["key"] == "vitrine.buckets":
            return int(row["value"])
    return DEFAULT_BUCKETS


def _partitions(spark: SparkSession, name: str) -> list[int]:
    return [int(p.split("=", 1)[1]) for (p,) in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def _newest(partitions: list[int], buckets: int) -> dict[int, int]:
    """The partition that holds each bucket's rows. Older ones are left if a merge stopped before dropping them."""
    return {p % buckets: p for p in sorted(partitions)}


def _in_partitions(spark: SparkSession, name: str, partitions: list[int]) -> DataFrame:
    return spark.table(name).filter(F.col(BUCKET_COL).isin(partitions)).drop(BUCKET_COL)


def current_rows(spark: SparkSession, name: str) -> DataFrame:
    """All rows of the bucketed table ``name``, without its partition column."""
    partitions = _partitions(spark, name)
    newest = list(_newest(partitions, table_buckets(spark, name)).values())
    return spark.table(name).drop(BUCKET_COL) if len(newest) == len(partitions) else _in_partitions(spark, name, newest)


def _staged(df: DataFrame, key: str, buckets: int) -> tuple[DataFrame, list[int]]:
    """A delivery written once, with its bucket column, and the buckets it touches."""
    rows = written(df.withColumn(BUCKET_COL, key_bucket(F.col(key), buckets)), f"{new_run_dir(df.sparkSession, 'delivery')}/rows")
    return rows, sorted(r[0] for r in rows.select(BUCKET_COL).distinct().collect())


def merge_into_bucketed(spark: SparkSession, name: str, table_root: str, source: DataFrame, key: str, merge) -> DataFrame:
    """Merge ``source`` into the bucketed table ``name``, rewriting only the touched buckets.

    ``merge(target_part, source)`` returns the new content of the touched buckets. The source is computed
    once. The target is read with partition pruning and the result written to a fresh folder; one statement
    adds its partitions and another drops those they replace, however many there are. A merge that stopped
    between the two leaves older partitions behind: :func:`current_rows` and the next merge pass over them.
    """
    buckets = table_buckets(spark, name)
    src, touched = _staged(source, key, buckets)
    if not touched:
        return spark.table(name)
    partitions = _partitions(spark, name)
    newest = _newest(partitions, buckets)
    first = buckets * (max(partitions, default=0) // buckets + 1)
    merged = merge(_in_partitions(spark, name, [newest[b] for b in touched if b in newest]), src.drop(BUCKET_COL))
    location = _write_buckets(merged.withColumn(BUCKET_COL, key_bucket(F.col(key), buckets) + F.lit(first)).select(*spark.table(name).columns), table_root)
    new = " ".join(f"PARTITION ({BUCKET_COL}={first + b}) LOCATION '{location}/{BUCKET_COL}={first + b}'" for b in touched)
    spark.sql(f"ALTER TABLE {name} ADD {new}")
    old = ", ".join(f"PARTITION ({BUCKET_COL}={p})" for p in partitions if p % buckets in set(touched))
    if old:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {old}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def rows_near(spark: SparkSession, name: str, keys: DataFrame, key: str) -> DataFrame:
    """The bucketed table's rows in the buckets that ``keys`` fall in; other buckets are not read."""
    buckets = table_buckets(spark, name)
    newest = _newest(_partitions(spark, name), buckets)
    touched = [r[0] for r in keys.select(key_bucket(keys[key], buckets)).distinct().collect()]
    return _in_partitions(spark, name, [newest[b] for b in touched if b in newest])


def append_new(spark: SparkSession, name: str, rows: DataFrame, key: str, identity: list[str]) -> DataFrame:
    """Append the rows of ``rows`` whose ``identity`` columns are not yet in the bucketed table.

    Only the buckets the rows fall in are read for the check, and new rows are appended into
    those partitions; nothing is rewritten. Repeating the same append adds nothing, so a replayed
    micro-batch is harmless.
    """
    buckets = table_buckets(spark, name)
    staged, touched = _staged(rows, key, buckets)
    if not touched:
        return spark.table(name)
    newest = _newest(_partitions(spark, name), buckets)
    present = _in_partitions(spark, name, [newest[b] for b in touched if b in newest]).select(*identity)
    moved = {b: newest[b] for b in touched if newest.get(b, b) != b}
    place = F.create_map(*[F.lit(n).cast("long") for pair in moved.items() for n in pair]) if moved else None
    partition = F.col(BUCKET_COL) if place is None else F.coalesce(F.try_element_at(place, F.col(BUCKET_COL)), F.col(BUCKET_COL))
    fresh = staged.join(present, identity, "left_anti").withColumn(BUCKET_COL, partition)
    fresh.select(*spark.table(name).columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
