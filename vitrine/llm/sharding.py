"""Shards of near equal bytes whose documents are alike, by a k-d tree over metadata.

A node of the tree is cut along the metadata dimension in which its documents differ most, at the value
below which the wanted share of its bytes lies, until every leaf is one shard. All nodes of a level are
cut at once: a histogram of bytes shows the cell in which each cut falls, and that cell is divided again
until it is light enough. The driver sees one row a node. Documents then find their leaf without a
shuffle, level by level, and move once, with their shard. Everything runs as column expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written

# Cells of a histogram, and the share of a shard's bytes by which a cut may miss its place.
CELLS = 1024
TOLERANCE = 0.002
# Bytes of a shard that one task writes.
PART_BYTES = 256 << 20
# Besides its text, a document counts so many bytes.
ROW_BYTES = 8
# A key is a value's place between the least and the greatest, then the text's hash, so many bits each.
BITS = 31


def text_place(value: Column) -> Column:
    """A number that orders texts by their first six bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def _bits(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BITS)


def _known(value: Column) -> Column:
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows, one a node at most, which are sent to the tasks that join them."""
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), F.lit(f"array<struct<{schema}>>")))))


def _down(rows: DataFrame, levels: list[list[dict]]) -> DataFrame:
    """Add each row's ``node`` below the cuts of ``levels``. The root is 1, the halves of n are 2n and 2n + 1."""
    rows = rows.withColumn("node", F.lit(1).cast("long"))
    for cuts in levels:
        table = _small_table(rows.sparkSession, cuts, "node:long,dimension:int,cut:long,id_cut:long")
        key = F.get("keys", F.col("dimension"))
        above = (key > F.col("cut")) | ((key == F.col("cut")) & (F.col("id_key") >= F.col("id_cut")))
        node = F.when(F.col("cut").isNull(), F.col("node")).otherwise(F.col("node") * 2 + above.cast("long"))
        rows = rows.join(table, "node", "left").withColumn("node", node).drop("dimension", "cut", "id_cut")
    return rows


def _cells(rows: DataFrame, asked: list[dict]) -> list[dict]:
    """The histogram cell of each node in which ``wanted`` bytes are reached, with the bytes ``before`` it."""
    table = _small_table(rows.sparkSession, asked, "node:long,dimension:int,low:long,high:long,wanted:double,before:long,cut:long")
    key = F.get("keys", F.col("dimension"))
    by_id = F.col("cut").isNotNull()
    inside = rows.join(table, "node").filter(~by_id | (key == F.col("cut"))).withColumn("place", F.when(by_id, F.col("id_key")).otherwise(key))
    inside = inside.filter(F.col("place").between(F.col("low"), F.col("high"))).withColumn("cell", F.expr(f"(place - low) div ((high - low) div {CELLS} + 1)"))
    cells = inside.groupBy("node", "wanted", "before", "cell").agg(F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last"))
    reached = cells.withColumn("reached", F.col("before") + F.sum("size").over(Window.partitionBy("node").orderBy("cell")))
    # The last cell stands for a share that rounding puts beyond all bytes.
    late = F.struct(F.col("reached") < F.col("wanted"), F.when(F.col("reached") < F.col("wanted"), -F.col("cell")).otherwise(F.col("cell")))
    found = reached.groupBy("node").agg(F.min_by(F.struct("first", "last", "size", (F.col("reached") - F.col("size")).alias("before")), late).alias("c"))
    return [r.asDict() for r in found.select("node", "c.*").collect()]


def _cuts(rows: DataFrame, nodes: list[dict], tolerance: float) -> list[dict]:
    """``node, dimension, cut, id_cut`` for nodes with ``dimension, low, high, wanted``.

    Copies of a text have one key. Only if they weigh too much are they cut apart, by their ids.
    """
    open_nodes = {n["node"]: {**n, "before": 0, "cut": None} for n in nodes}
    done = []
    while open_nodes:
        for cell in _cells(rows, list(open_nodes.values())):
            node = open_nodes[cell["node"]]
            by_id = node["cut"] is not None
            if cell["size"] > tolerance and cell["first"] < cell["last"]:
                node.update(low=cell["first"], high=cell["last"], before=cell["before"])
            elif cell["size"] > tolerance and not by_id:
                node.update(cut=cell["first"], low=0, high=(1 << BITS) - 1, before=cell["before"])
            else:
                goes_above = 2 * (node["wanted"] - cell["before"]) < cell["size"]
                at = cell["first"] if goes_above else cell["last"] + 1
                done.append({"node": node["node"], "dimension": node["dimension"], "cut": node["cut"] if by_id else at, "id_cut": at if by_id else 0})
                del open_nodes[cell["node"]]
    return done


def shard(docs: DataFrame, location: str, shards: int | None = None, shard_bytes: int = 1 << 30, id_col: str = "doc_id", text_col: str = "text", dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Write ``docs`` to ``location`` as one folder a shard and return them with ``shard`` and ``slot``.

    Shards are numbered from 0; there are as many as asked for, or as ``shard_bytes`` each need. Their
    bytes (UTF-8 text and ``ROW_BYTES`` a row) differ by little more than the heaviest document near a
    cut. ``slot`` counts the rows of a shard from 0, without gaps.

    ``dimensions`` are numbers of each row by which documents in a shard shall be alike; by default the text's
    length. Copies of a text go to one shard if their dimensions are equal and they are no large part of
    a shard. Null dimensions count as the least value, as do those that are not finite. Every row is kept: null texts count as
    empty, null ids and repeated rows are rows like others. Columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    text, own_id = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")), F.col(f"`{id_col}`")
    size = F.octet_length(text).cast("long") + ROW_BYTES
    dims = [_known(d) for d in (dimensions or {"length": F.log1p(F.octet_length(text))}).values()]
    facts = docs.select(_bits(text).alias("text_key"), _bits(own_id).alias("id_key"), size.alias("size"), F.xxhash64(own_id, F.lit("part")).alias("part"), F.array(*dims).alias("values"))
    facts = written(facts, f"{new_run_dir(spark, 'sharding')}/facts")

    ends = [f(F.get("values", F.lit(i))) for i in range(len(dims)) for f in (F.min, F.max)]
    total, *ends = facts.agg(F.coalesce(F.sum("size"), F.lit(0)), *ends).first()
    shards = shards or max(1, -(-total // shard_bytes))
    parts = -(-total // (shards * PART_BYTES)) or 1

    def keys(values: list[Column], text_key: Column) -> Column:
        out = []
        for value, low, high in zip(values, ends[::2], ends[1::2], strict=True):
            share = (value - low) / (high - low) if low is not None and high > low else F.lit(0.0)
            out.append(F.shiftleft(F.coalesce(F.floor(share * ((1 << BITS) - 1)), F.lit(0)).cast("long"), BITS) + text_key)
        return F.array(*out)

    rows = facts.select("id_key", "size", "part", keys([F.get("values", F.lit(i)) for i in range(len(dims))], F.col("text_key")).alias("keys"))
    leaves, levels = {1: shards}, []
    while any(n > 1 for n in leaves.values()):
        below = _down(rows, levels)
        ends_now = [f(F.get("keys", F.lit(i))) for i in range(len(dims)) for f in (F.min, F.max)]
        nodes = []
        for node, size_now, *now in below.groupBy("node").agg(F.sum("size"), *ends_now).collect():
            if leaves[node] > 1:
                widths = [(high >> BITS) - (low >> BITS) for low, high in zip(now[::2], now[1::2], strict=True)]
                widest = widths.index(max(widths))
                share = leaves[node] // 2 / leaves[node]
                nodes.append({"node": node, "dimension": widest, "low": now[2 * widest], "high": now[2 * widest + 1], "wanted": size_now * share})
        if not nodes:
            break
        levels.append(_cuts(below, nodes, TOLERANCE * total / shards))
        leaves = {half: n for node, all_of in leaves.items() for half, n in (((2 * node, all_of // 2), (2 * node + 1, all_of - all_of // 2)) if all_of > 1 else ((node, 1),))}

    numbers = [{"node": node, "shard": i} for i, node in enumerate(sorted(leaves, key=lambda n: bin(n)))]
    in_shards = lambda df: _down(df, levels).join(_small_table(spark, numbers, "node:long,shard:int"), "node").withColumn("part", F.pmod("part", F.lit(parts)))
    counts = in_shards(rows).groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("first"))

    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _bits(own_id).alias("id_key"), F.xxhash64(own_id, F.lit("part")).alias("part"), keys(dims, _bits(text)).alias("keys"))
    placed = in_shards(own).select("row", "id_key", "shard", "part").join(first, ["shard", "part"])
    slot = F.col("first") + F.row_number().over(Window.partitionBy("shard", "part").orderBy("id_key")) - 1
    out = placed.select("row.*", slot.alias("slot"), "shard")
    out.write.partitionBy("shard").parquet(location)
    return spark.read.schema(out.schema).parquet(location)
