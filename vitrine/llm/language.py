"""Language of a text by hyperdimensional profiles.

Every letter owns a random vector of +1 and -1 drawn from its code point. A letter trigram is bound
into one vector: the product of its letters' vectors, each rotated by its place. A text is the sum of
its trigrams' vectors, a language the sum of its training texts, scaled to one length. The language
whose profile has the highest cosine with the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 512
UNKNOWN = "und"
# Training texts per language at most: profiles settle long before.
TEXTS_PER_LANGUAGE = 2000
PARTS = 40  # of a language, while its training texts are picked
TEXTS_AT_ONCE = 256
PLACES = 21  # bits that hold a code point


@dataclass(frozen=True)
class Profiles:
    """``vectors[i]`` is the unit vector of language ``names[i]``."""

    names: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1 << 14)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _trigrams(text: str) -> np.ndarray:
    """Codes of all letter trigrams of a text; each run of other characters counts as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return codes[:-2] << 2 * PLACES | codes[1:-1] << PLACES | codes[2:]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its trigram vectors; zero for texts without a letter."""
    grams = [_trigrams(t) for t in texts]
    together = np.concatenate(grams) if grams else np.zeros(0, np.int64)
    # Few letters occur at once, so trigrams get small dense codes and need no sorting.
    letters = np.flatnonzero(np.bincount(together & ((1 << PLACES) - 1), minlength=1))
    letters = np.union1d(letters, [0, *(int(g[0]) >> PLACES & ((1 << PLACES) - 1) for g in grams if len(g))])
    n = len(letters)
    if n**3 <= 1 << 22:
        dense = np.zeros(int(letters[-1]) + 1, np.int64)
        dense[letters] = np.arange(n)
        mask = (1 << PLACES) - 1
        small = (dense[together >> 2 * PLACES] * n + dense[together >> PLACES & mask]) * n + dense[together & mask]
        seen = np.zeros(n**3, bool)
        seen[small] = True
        used = np.flatnonzero(seen)
        place = np.zeros(n**3, np.int32)
        place[used] = np.arange(len(used))
        columns = place[small]
        first, second, third = letters[used // (n * n)], letters[used // n % n], letters[used % n]
    else:
        used, columns = np.unique(together, return_inverse=True)
        first, second, third = used >> 2 * PLACES, used >> PLACES & ((1 << PLACES) - 1), used & ((1 << PLACES) - 1)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not len(used):
        return out
    vectors = np.stack([_letter_vector(int(c)) for c in letters])
    at = [np.searchsorted(letters, part) for part in (first, second, third)]
    ends = np.cumsum([len(g) for g in grams])
    block = 1 << 13
    for low in range(0, len(used), block):
        part = slice(low, low + block)
        bound = np.roll(vectors, 2, axis=1)[at[0][part]] * np.roll(vectors, 1, axis=1)[at[1][part]] * vectors[at[2][part]]
        counts = np.zeros((len(texts), len(bound)), np.float32)
        for k, end in enumerate(ends):
            own = columns[end - len(grams[k]) : end] - low
            own = own[(own >= 0) & (own < len(bound))] if len(used) > block else own
            counts[k] = np.bincount(own, minlength=len(bound))
        out += counts @ bound.astype(np.float32)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_profiles(texts: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages in ``lang_col``, from ``per_language`` texts each at most,
    rounded up to a multiple of ``PARTS``.

    The texts are picked by the hash of their ids; rows whose text or language is null are left out.
    Tasks return one sum per language, never texts.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                vectors = _unit(text_vectors(part.column(1).to_pylist()))
                for name, vector in zip(part.column(0).to_pylist(), vectors, strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], names=["lang", "total"]
        )

    known = texts.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    known = known.filter("lang is not null and text is not null")
    # A language may hold most rows. Its ids fall into parts evenly and each part gives its share, which is
    # few enough for every task to send on no more than that.
    order = Window.partitionBy("lang", F.pmod("draw", F.lit(PARTS))).orderBy("draw", "id")
    drawn = known.select("id", "lang", F.xxhash64("id").alias("draw")).withColumn("k", F.row_number().over(order))
    picked = drawn.filter(F.col("k") <= -(-per_language // PARTS))
    # However many texts there are, these ids are few, so they go to the texts and only picked texts are moved. Without
    # that move every task that reads texts would send sums of its own.
    chosen = known.join(F.broadcast(picked.select("id").distinct()), "id", "left_semi").select("lang", "text").hint("rebalance")
    sums: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(bundle, "lang string, total array<double>").collect():
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.total)
    names = sorted(sums)
    return Profiles(names, _unit(np.stack([sums[n] for n in names])) if names else np.zeros((0, DIMENSIONS)))


def identify(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score`` for every row of ``docs``, whole texts judged.

    ``score`` is the cosine with the winning profile, from 0 to 1; ties go to the first language name.
    Texts that are null or hold no letter get ``und`` and 0, as does every text when no profile was
    learned. Repeated rows keep their repeats; other columns are ignored.
    """
    names, matrix = profiles.names, profiles.vectors.T.astype(np.float32)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                vectors = text_vectors([t or "" for t in batch.column(1).slice(low, TEXTS_AT_ONCE).to_pylist()])
                if not names:
                    langs += [UNKNOWN] * len(vectors)
                    scores += [0.0] * len(vectors)
                    continue
                cosines = _unit(vectors) @ matrix
                best = cosines.argmax(axis=1)
                empty = ~vectors.any(axis=1)
                langs += [UNKNOWN if e else names[b] for b, e in zip(best, empty, strict=True)]
                scores += np.where(empty, 0.0, cosines.max(axis=1).clip(0, 1)).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    found = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(scan, "id long, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", least: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language: not ``und``, and a score of ``least`` or more."""
    good = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(id_col).distinct()
    return docs.join(good, id_col, "left_semi")
