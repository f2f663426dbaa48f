"""Exact top-k search by inner product.

Blocks of vectors of like length meet the queries from the longest vectors down, each query keeping its
k best. Its k-th best product, divided by its own length and the block's longest, is the cosine it still
needs there. Above 1 the query skips the block. A high cosine is hard to reach, so only vectors whose
value in the query's strongest coordinate allows it are multiplied; for lower ones, only vectors that
are long enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.vector_blocks import Best, Block, packed, products, reach, walk, whole_numbers
from vitrine.session import new_run_dir

# From this local cosine on, a coordinate rules out more vectors than length does.
COORDINATE_COSINE = 0.8
# So many vectors come first, then twice as many each time: early ones set the scores that later ones need.
FIRST_ROWS = 64


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, vector`` with every component x as the integer floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out, as are null ids.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_numbers(F.col(f"`{vector_col}`"), scale).alias("vector"))
    return rows.filter("id is not null and vector is not null")


class _Search:
    """The best ``k`` matches of some queries among the vectors met so far."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.best, self.seen = queries, Best(np.full(len(queries), -np.inf), k), 0

    def meet(self, block: Block) -> None:
        low = 0
        while low < len(block):
            part = block.rows(slice(low, low + max(FIRST_ROWS, self.seen)))
            self._meet(part)
            low += len(part)
            self.seen += len(part)

    def _meet(self, block: Block) -> None:
        needed, slack = self.best.needed, 1 - 1e-9
        cosine = np.where(needed > 0, needed / (self.queries.lengths * block.lengths.max()) * slack, -1.0)
        by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
        if len(by_length):
            enough = (needed[by_length] / self.queries.lengths[by_length]).min() * slack
            self._multiply(by_length, block.rows(block.lengths >= enough) if enough > block.lengths.min() else block)
        by_coordinate = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        for q in by_coordinate:
            unit = self.queries.units[q, : block.vectors.shape[1]]
            f = int(np.abs(unit).argmax()) if len(unit) else None
            if f is not None:
                low, high = reach(unit[f], cosine[q])
                self._multiply(np.array([q]), block.rows((block.units[:, f] >= low) & (block.units[:, f] <= high)))

    def _multiply(self, queries: np.ndarray, block: Block) -> None:
        scores = products(self.queries.rows(queries), block)
        q, v = np.nonzero(scores >= self.best.needed[queries][:, None])
        row, ids = queries[q], block.ids[v]
        other = self.queries.ids[row] != ids
        self.best.add(row[other], ids[other], scores[q, v][other])

    def result(self) -> tuple:
        return self.queries.ids[self.best.slot], self.best.ids, self.best.scores


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` highest inner products of every query with ``vectors``.

    Both tables hold ``id, vector`` (integers); a vector with the query's own id is no candidate. Ties
    go to the smaller id, ranks start at 1, and a query has fewer rows only if there are fewer
    candidates. Rows that repeat an id are separate candidates; of queries with one id, that with the
    smallest vector counts. Shorter vectors count as filled up with zeros. Scores are exact while
    products fit a long. Null ids and vectors are ignored, as are other columns. Empty tables give no rows.
    """
    work = new_run_dir(vectors.sparkSession, "vector-search")
    none = F.array().cast("array<long>").alias("facts")
    as_rows = lambda df: df.select("id", none, F.col("vector").cast("array<long>").alias("vector")).filter("id is not null and vector is not null")
    candidates = packed(as_rows(vectors), f"{work}/vectors")
    asked = packed(as_rows(queries.groupBy("id").agg(F.min("vector").alias("vector"))), f"{work}/queries")
    found = walk(asked, candidates, lambda block: _Search(block, k), "query_id long, id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.id", (-F.col("hit.low")).alias("score"))
