"""Blocks of whole-number vectors, and a walk in which blocks of queries meet blocks of vectors.

A few rows are queries and all rows are candidates, so neither side fits one task. Queries are dealt
into groups that fit into memory, vectors into stripes; every task walks one stripe for one group, the
longest vectors first. Both sides are written once, packed, before they are paired: a task that runs
again sees the same blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import written

BLOCK_ROWS = 2048
# Queries that one task holds at once, and how many of them it multiplies together.
GROUP_ROWS = 1 << 17
CHUNK_ROWS = 4096
# Fewer vectors are not worth a stripe of their own.
STRIPE_ROWS = 4096
PACKED = "longest double, ids binary, facts binary, n_facts int, vectors binary, width int, unit int"
_PACKED_TYPES = (pa.float64(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.int32(), pa.int32())


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component x as the integer floor(scale * x); null if the vector or a component is null or not finite."""
    x = vector.cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(x, lambda c: F.floor(c * scale).cast("long")))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Rows of numbers as one matrix, shorter rows filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            ids, facts, vectors = batch.slice(low, BLOCK_ROWS).columns
            facts, vectors = _matrix(facts), _matrix(vectors)
            least = np.int16 if np.abs(vectors).max(initial=0) < 1 << 15 else np.int64
            longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0)))
            out.append((longest, ids.to_numpy().tobytes(), facts.tobytes(), facts.shape[1], vectors.astype(least).tobytes(), vectors.shape[1], np.dtype(least).itemsize))
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PACKED_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PACKED.split(", ")])


def packed(rows: DataFrame, location: str) -> DataFrame:
    """Rows ``id, facts, vector`` written as blocks of vectors of like length, each with a ``number``."""
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    ordered = rows.select("id", "facts", "vector", squares.alias("squares")).sortWithinPartitions(F.desc("squares")).select("id", "facts", "vector")
    return written(ordered.mapInArrow(_pack, PACKED).withColumn("number", F.monotonically_increasing_id()), location)


class Block:
    """Vectors with their ids, lengths and facts (further whole numbers of each row)."""

    def __init__(self, ids: np.ndarray, facts: np.ndarray, vectors: np.ndarray):
        self.ids, self.facts, self.vectors = ids, facts, vectors
        self.lengths = np.maximum(np.sqrt((vectors.astype(float) ** 2).sum(axis=1)), 1e-12)
        self.largest = int(np.abs(vectors.astype(np.int64)).max(initial=0))
        self._units: np.ndarray | None = None
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __len__(self) -> int:
        return len(self.ids)

    def rows(self, chosen: slice | np.ndarray) -> Block:
        return Block(self.ids[chosen], self.facts[chosen], self.vectors[chosen])

    @property
    def units(self) -> np.ndarray:
        if self._units is None:
            self._units = self.vectors / self.lengths[:, None]
        return self._units

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """All values of one coordinate of the unit vectors in ascending order, and their rows."""
        if coordinate not in self._lists:
            values = self.units[:, coordinate]
            order = np.argsort(values, kind="stable")
            self._lists[coordinate] = values[order], order
        return self._lists[coordinate]


def joined(blocks: list[Block]) -> Block:
    width = max(b.vectors.shape[1] for b in blocks)
    vectors = [np.pad(b.vectors, ((0, 0), (0, width - b.vectors.shape[1]))) for b in blocks]
    return Block(np.concatenate([b.ids for b in blocks]), np.concatenate([b.facts for b in blocks]), np.concatenate(vectors))


def products(a: Block, b: Block) -> np.ndarray:
    """Exact inner products of all rows, as floats where these hold them."""
    width = min(a.vectors.shape[1], b.vectors.shape[1])
    bound = a.largest * b.largest * max(1, width)
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return a.vectors[:, :width].astype(kind) @ b.vectors[:, :width].astype(kind).T


def reach(mine: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values a coordinate can have in a unit vector whose cosine with another is ``cosine`` or more,
    if the other has ``mine`` there."""
    arc = np.sqrt(np.maximum(0, 1 - mine**2) * np.maximum(0, 1 - cosine**2))
    return np.where(mine > -cosine, mine * cosine - arc, -1.0) - 1e-9, np.where(mine < cosine, mine * cosine + arc, 1.0) + 1e-9


class Best:
    """The ``k`` highest scores of every slot, ties to the smaller id, none below the slot's ``needed``."""

    def __init__(self, needed: np.ndarray, k: int):
        self.needed, self.k = needed.astype(np.float64), k
        self.last = np.full(len(needed), np.iinfo(np.int64).max)
        self.slot, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.needed[slot]
        good = (scores > least) | ((scores == least) & (ids <= self.last[slot]))
        if not good.any():
            return
        slot, ids, scores = slot[good], ids[good], scores[good].astype(np.int64)
        touched = np.zeros(len(self.needed), bool)
        touched[slot] = True
        old = touched[self.slot]
        slot, ids, scores = (np.concatenate(c) for c in ((self.slot[old], slot), (self.ids[old], ids), (self.scores[old], scores)))
        order = np.lexsort((ids, -scores, slot))
        slot, ids, scores = slot[order], ids[order], scores[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == self.k - 1
        self.needed[slot[full]], self.last[slot[full]] = scores[full], ids[full]
        keep = rank < self.k
        self.slot, self.ids, self.scores = (np.concatenate([a[~old], b[keep]]) for a, b in ((self.slot, slot), (self.ids, ids), (self.scores, scores)))


def _unpacked(row: dict) -> Block:
    ids = np.frombuffer(row["ids"], np.int64)
    facts = np.frombuffer(row["facts"], np.int64).reshape(len(ids), row["n_facts"])
    return Block(ids, facts, np.frombuffer(row["vectors"], f"i{row['unit']}").reshape(len(ids), row["width"]))


def walk(queries: DataFrame, vectors: DataFrame, start: Callable[[Block], object], schema: str) -> DataFrame:
    """Every packed query meets every packed vector; rows of ``schema`` from all tasks.

    ``start(block)`` takes some queries and returns an object whose ``meet(block)`` is called with
    vectors, the longest first, and whose ``result()`` gives its columns afterwards. It sees one stripe of
    the vectors only, so each query has a result from every stripe.
    """
    size = lambda df: df.agg(F.coalesce(F.sum(F.length("ids")), F.lit(0))).first()[0] // 8
    n_queries, n_vectors = size(queries), size(vectors)
    groups = -(-n_queries // GROUP_ROWS) or 1
    # With so many stripes, queries are copied as much as vectors.
    stripes = max(1, min(n_vectors // STRIPE_ROWS, groups * n_vectors // max(1, n_queries)))
    dealt = lambda n: F.pmod(F.xxhash64("number"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["group", "stripe", "asks", *[c.split()[0] for c in PACKED.split(", ")]]
    both = queries.withColumn("group", dealt(groups)).withColumn("stripe", every(stripes)).withColumn("asks", F.lit(True)).select(columns)
    both = both.unionByName(vectors.withColumn("stripe", dealt(stripes)).withColumn("group", every(groups)).withColumn("asks", F.lit(False)).select(columns))
    met = both.repartition(groups * stripes, "group", "stripe").sortWithinPartitions("group", "stripe", F.desc("asks"), F.desc("longest"))
    names = [c.split()[0] for c in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asking, walkers = None, [], []

        def results() -> Iterator[pa.RecordBatch]:
            for walker in walkers:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in walker.result()], names=names)

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if place != (row["group"], row["stripe"]):
                    yield from results()
                    place, asking, walkers = (row["group"], row["stripe"]), [], []
                if row["asks"]:
                    asking.append(_unpacked(row))
                    continue
                if asking:
                    block, asking = joined(asking), []
                    walkers = [start(block.rows(slice(low, low + CHUNK_ROWS))) for low in range(0, len(block), CHUNK_ROWS)]
                if walkers:
                    vectors = _unpacked(row)
                    for walker in walkers:
                        walker.meet(vectors)
        yield from results()

    return met.mapInArrow(scan, schema)
