"""Hard negatives for training on embeddings: unlike vectors that score nearly as high as like ones.

Two walks over blocks of vectors of like length. The first finds each anchor's best vectors of its own
label, its positives; the second the best vectors of other labels within each positive's score band. An
anchor's lowest score that still counts, divided by its own length and the block's longest, is the
cosine it needs there. A high cosine leaves narrow ranges for the coordinates in which the anchor is
strongest: the ranges are looked up in the block's sorted coordinate lists, and only vectors in all of
them are multiplied. Where the ranges exclude next to nothing, many anchors are multiplied at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.vector_blocks import Best, Block, packed, products, reach, walk
from vitrine.session import new_run_dir

# An anchor's strongest coordinates whose lists are looked up.
FOCUS = 3
# From this cosine on, the ranges of three coordinates exclude most vectors.
FOCUS_COSINE = 0.9
# So many vectors come first, then twice as many each time: early ones set the scores that later ones need.
FIRST_ROWS = 64


def in_reach(block: Block, anchor: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``block`` whose values in the anchor's strongest coordinates allow ``cosine``."""
    anchor = anchor[: block.vectors.shape[1]]
    focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
    low, high = reach(anchor[focus], np.full(len(focus), cosine))
    hits = np.zeros(len(block), np.int8)
    for f, a, b in zip(focus.tolist(), low, high, strict=True):
        values, rows = block.sorted_list(f)
        hits[rows[np.searchsorted(values, a) : np.searchsorted(values, b, "right")]] += 1
    return np.flatnonzero(hits == len(focus))


class _Miner:
    """Anchors with score bands ``low`` to ``high`` (anchors x bands) and the best vectors in each."""

    def __init__(self, anchors: Block, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.anchors, self.high, self.same_label = anchors, high, same_label
        self.best = Best(np.where(low <= high, low, np.inf).ravel(), k)
        self.seen = 0

    def meet(self, block: Block) -> None:
        low = 0
        while low < len(block):
            part = block.rows(slice(low, low + max(FIRST_ROWS, self.seen)))
            self._meet(part)
            low += len(part)
            self.seen += len(part)

    def _meet(self, block: Block) -> None:
        needed = self.best.needed.reshape(self.high.shape).min(axis=1, initial=np.inf)
        longest = block.lengths.max()
        cosine = np.where(needed > 0, needed / (self.anchors.lengths * longest) * (1 - 1e-9), -1.0)
        together = np.flatnonzero(cosine < FOCUS_COSINE)
        if len(together):
            self._verify(together, needed[together], block)
        for a in np.flatnonzero((cosine >= FOCUS_COSINE) & (cosine <= 1)):
            rows = in_reach(block, self.anchors.units[a], cosine[a])
            if len(rows):
                self._verify(np.array([a]), needed[[a]], block.rows(rows))

    def _verify(self, anchors: np.ndarray, needed: np.ndarray, block: Block) -> None:
        scores = products(self.anchors.rows(anchors), block)
        a, v = np.nonzero((scores >= needed[:, None]) & (scores <= self.high[anchors].max(axis=1, initial=-np.inf)[:, None]))
        row, ids, scores = anchors[a], block.ids[v], scores[a, v]
        fits = (self.anchors.facts[row, 0] == block.facts[v, 0]) == self.same_label
        fits &= self.anchors.ids[row] != ids
        row, ids, scores = row[fits], ids[fits], scores[fits]
        bands = self.high.shape[1]
        for band in range(bands):
            inside = scores <= self.high[row, band]
            self.best.add(row[inside] * bands + band, ids[inside], scores[inside])


class _Positives(_Miner):
    def __init__(self, anchors: Block, k: int):
        open_band = np.full((len(anchors), 1), np.inf)
        super().__init__(anchors, -open_band, open_band, k, same_label=True)

    def result(self) -> tuple:
        return self.anchors.ids[self.best.slot], self.best.ids, self.best.scores


class _Negatives(_Miner):
    def __init__(self, anchors: Block, k: int, band: tuple[int, int]):
        # Facts: label, number of positives, their ids, their scores.
        n = (anchors.facts.shape[1] - 2) // 2
        self.positives, self.scores = anchors.facts[:, 2 : 2 + n], anchors.facts[:, 2 + n :]
        there = np.arange(n) < anchors.facts[:, 1:2]
        low, high = (-(-self.scores * band[0] // 100)), self.scores * band[1] // 100
        super().__init__(anchors, np.where(there, low, np.inf), np.where(there, high, -np.inf), k, same_label=False)

    def result(self) -> tuple:
        row, n = np.divmod(self.best.slot, self.positives.shape[1])
        return self.anchors.ids[row], self.positives[row, n], self.scores[row, n], self.best.ids, self.best.scores


def _first(k: int):
    """The first ``k`` of the group's ``id, score``, highest scores first, ties by the smaller id."""
    return F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "id"))), 1, k)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` (ranks from 1).

    Both tables hold ``id, label, vector`` (whole numbers). A score is the inner product with the anchor;
    higher ones come first, ties by the smaller id. An anchor's positives are its first ``positives``
    other vectors of the same label. For each, the first ``negatives`` vectors of other labels are
    returned whose scores are ``band`` percent of the positive's. All are returned if there are fewer;
    a negative positive score has no such band.

    Rows with a null id, label or vector take no part. Rows that repeat an id are separate candidates;
    of anchors with one id, that with the smallest label and vector counts. Shorter vectors count as filled up
    with zeros. Scores are exact while a hundred times their size fits a long. Other columns are
    ignored, empty tables give no rows.
    """
    work = new_run_dir(vectors.sparkSession, "hard-negatives")
    sound = "id is not null and label is not null and vector is not null"
    as_rows = lambda df: df.select("id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).filter(sound)
    asking = as_rows(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    candidates = packed(as_rows(vectors).withColumn("facts", F.array("label")), f"{work}/vectors")
    first = packed(asking.withColumn("facts", F.array("label")), f"{work}/anchors")

    found = walk(first, candidates, lambda block: _Positives(block, positives), "anchor long, id long, score long")
    found = found.groupBy(F.col("anchor").alias("id")).agg(_first(positives).alias("best"))
    filled = lambda values: F.slice(F.concat(values, F.array_repeat(F.lit(0).cast("long"), positives)), 1, positives)
    ids, scores = F.transform("best", lambda p: p["id"]), F.transform("best", lambda p: -p["low"])
    facts = F.concat(F.array("label", F.size("best").cast("long")), filled(ids), filled(scores))
    second = packed(asking.join(found, "id").withColumn("facts", facts), f"{work}/anchors-with-positives")

    found = walk(second, candidates, lambda block: _Negatives(block, negatives, band), "anchor long, positive long, positive_score long, id long, score long")
    best = found.groupBy("anchor", "positive", "positive_score").agg(_first(negatives).alias("best"))
    return best.select("anchor", "positive", "positive_score", F.posexplode("best").alias("at", "hit")).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("hit.id").alias("negative_id"),
        "positive_score",
        (-F.col("hit.low")).alias("negative_score"),
    )
