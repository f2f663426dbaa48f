"""A manifest of hashes by which single documents of a data set can be checked.

The documents of each source are the leaves of a tree in which 16 nodes in a row become one; the sources'
roots are joined in the same way. A row of the manifest is an aligned block of 4096 leaves and keeps every
level below its own root as one string of hex digests. Fixed-width pieces of a level hash to the next,
and the pieces on both sides of a node are its siblings. The blocks' roots are the leaves of further
blocks until one is left, so no task holds more than a block. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written

ARITY = 16
LEVELS = 3
BLOCK = ARITY**LEVELS
DIGEST = 64  # hex digits
NO_PATH = "cast(array() as array<struct<left:binary,right:binary>>)"


def digest(data: Column) -> Column:
    """SHA-256 in lower-case hex, as bytes: pieces of bytes are found without counting characters."""
    return F.sha2(data, 256).cast("binary")


def leaf(columns: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(nodes: DataFrame, order: list[str], location: str) -> DataFrame:
    """Add ``position``, from 0 within each ``tree`` in the order of ``order``, and ``total``, the tree's rows.

    Rows are dealt by range, and written: the ranges are drawn anew whenever they are computed.
    """
    ranged = nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranged = written(ranged, location)
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    first = counts.select("tree", "range", (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("first"), F.sum("n").over(tree).alias("total"))
    rows = ranged.withColumn("row", F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)))
    return rows.join(first, ["tree", "range"]).withColumn("position", F.col("first") + F.col("row") - 1).drop("first", "row", "range")


def _parents(level: Column) -> Column:
    """The next level: one digest for every 16 of ``level``."""
    width = ARITY * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Rows ``tree, position, total, node`` as blocks with their ``levels`` and ``block_root``."""
    row = F.struct("position", "node", *kept)
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    joined = F.array_join(F.transform("rows", lambda r: r["node"].cast("string")), "").cast("binary")
    blocks = blocks.select("tree", "total", "block", *[f"rows.{c}" for c in kept], joined.alias("level0"))
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("total") > ARITY**i, _parents(F.col(f"level{i}"))))
    root = F.coalesce(*[F.col(f"level{i}") for i in range(LEVELS, -1, -1)])
    return blocks.withColumn("block_root", root).drop(f"level{LEVELS}")


def _path(at: Column) -> Column:
    """The siblings on both sides of the block's node ``at`` and of its parents, lowest first."""

    def siblings(i: int) -> Column:
        node = F.floor(at / ARITY**i).cast("int")
        own, level = node % ARITY, F.col(f"level{i}")
        left = F.substring(level, (node - own) * DIGEST + 1, own * DIGEST)
        right = F.substring(level, (node + 1) * DIGEST + 1, (ARITY - 1 - own) * DIGEST)
        return F.when(F.col("total") > ARITY**i, F.struct(left.alias("left"), right.alias("right")))

    return F.concat(F.filter(F.array(*map(siblings, range(LEVELS))), lambda s: s.isNotNull()), F.col("path"))


def _above(blocks: DataFrame, work: str) -> DataFrame:
    """``tree, block, top, path`` for all blocks: the tree's root and the way from the block's to it."""
    most = blocks.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]
    if most <= BLOCK:
        return blocks.select("tree", "block", F.col("block_root").alias("top"), F.expr(NO_PATH).alias("path"))
    total = F.ceil(F.col("total") / BLOCK)
    nodes = blocks.select("tree", F.col("block").alias("position"), total.alias("total"), F.col("block_root").alias("node"))
    return _ways(nodes, f"{work}/above").withColumnRenamed("position", "block")


def _ways(nodes: DataFrame, work: str) -> DataFrame:
    """``tree, position, top, path`` for nodes ``tree, position, total, node``."""
    blocks = written(_blocks(nodes, []), f"{work}/blocks")
    inside = blocks.join(_above(blocks, work), ["tree", "block"])
    places = F.sequence(F.lit(0), (F.octet_length("level0") / DIGEST).cast("int") - 1)
    ways = inside.select("tree", "block", "top", F.posexplode(F.transform(places, _path)).alias("at", "path"))
    return ways.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("position"), "top", "path")


def write_manifest(docs: DataFrame, location: str, columns: list[str], id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Write the manifest of ``docs`` to ``location`` and return it, one row a block of documents.

    A document's leaf covers ``columns``. Leaves ascend by id within their source; sources ascend by their
    UTF-8 bytes, null first. While a source has several nodes, every 16 in a row become one, the last
    ones even if fewer; the sources' roots likewise. A null source is a source and a null id comes first; rows that repeat an id
    are leaves of their own, ordered by their digests. Other columns are ignored. An empty table gives an empty manifest.
    """
    work = new_run_dir(docs.sparkSession, "merkle")
    # As a struct, a null source is equal to itself in joins.
    rows = docs.select(F.struct(F.col(f"`{source_col}`").alias("source")).alias("tree"), F.col(f"`{id_col}`").alias("id"), leaf([F.col(f"`{c}`") for c in columns]).alias("node"))
    blocks = written(_blocks(_numbered(rows, ["id", "node"], f"{work}/leaves"), ["id"]), f"{work}/blocks")
    above = written(_above(blocks.drop("id", "level0", "level1", "level2"), work), f"{work}/above-blocks")

    tops = above.filter("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    sources = _numbered(tops, ["of"], f"{work}/sources")
    sources = written(sources, f"{work}/numbered-sources")
    roots = _ways(sources.select("tree", "position", "total", "node"), f"{work}/roots")
    roots = sources.select("position", F.col("of").alias("tree")).join(roots.select("position", F.col("top").alias("root"), F.col("path").alias("last")), "position")
    above = above.join(roots.drop("position"), "tree").select("tree", "block", F.col("top").alias("subroot"), "root", F.concat("path", "last").alias("path"))
    return written(blocks.drop("block_root").withColumnRenamed("id", "ids").join(above, ["tree", "block"]), location)


def verify(manifest: DataFrame, docs: DataFrame, columns: list[str], id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Check ``docs`` against a manifest written with the same ``columns``; one row for every document of it.

    ``<id_col>, leaf, subroot, root`` are the manifest's, ``proof_sha256`` is the digest of the leaf's siblings on
    its way to the root, left to right, lowest first. ``folded_root`` is what the document as it is now gives
    with these siblings, null if it is gone; ``verified`` tells whether it is the root. Documents that the
    manifest does not know are not returned. Rows that repeat an id are compared in the order of their digests.
    """
    keys = ["tree", "id", "copy"]
    now = docs.select(F.struct(F.col(f"`{source_col}`").alias("source")).alias("tree"), F.struct(F.col(f"`{id_col}`").alias("id")).alias("id"), leaf([F.col(f"`{c}`") for c in columns]).alias("now"))
    now = now.withColumn("copy", F.row_number().over(Window.partitionBy("tree", "id").orderBy("now")))
    then = manifest.select("tree", "block", F.posexplode("ids").alias("at", "id")).withColumn("id", F.struct("id"))
    then = then.withColumn("copy", F.row_number().over(Window.partitionBy("tree", "id").orderBy("block", "at")))
    found = then.join(now, keys, "left").groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("at", "now"))).alias("found"))

    def check(id_: Column, at: Column) -> Column:
        def use(path: Column) -> Column:
            siblings = F.aggregate(path, F.lit("").cast("binary"), lambda all_, s: F.concat(all_, s["left"], s["right"]))
            folded = F.aggregate(path, F.get("found", at)["now"], lambda node, s: digest(F.concat(s["left"], node, s["right"])))
            own = F.substring(F.col("level0"), at * DIGEST + 1, F.lit(DIGEST))
            return F.struct(id_.alias(id_col), own.cast("string").alias("leaf"), F.sha2(siblings, 256).alias("proof_sha256"), folded.cast("string").alias("folded_root"))

        return F.get(F.transform(F.array(_path(at)), use), F.lit(0))

    checked = manifest.join(found, ["tree", "block"]).select("subroot", "root", F.explode(F.transform("ids", check)).alias("row"))
    return checked.select(
        f"row.{id_col}",
        "row.leaf",
        F.col("subroot").cast("string").alias("subroot"),
        F.col("root").cast("string").alias("root"),
        "row.proof_sha256",
        "row.folded_root",
        F.coalesce(F.col("row.folded_root") == F.col("root").cast("string"), F.lit(False)).alias("verified"),
    )
