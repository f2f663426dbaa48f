"""Mixing documents to target shares of domains they belong to only in part.

A classifier learned from labelled texts gives every document a probability for each domain. Its rate,
how often it enters the mix, is fitted so that the expected words per domain meet the targets: least
squares over nonnegative rates by projected gradient steps. A step needs only one sum per domain from
all documents, and a document's rate follows from the few numbers of each step, so no rates are stored
or shuffled between steps.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written

# Bounds of the training sample: texts of each domain, and letters of a text that may enter it.
TEXTS_PER_DOMAIN = 1000
LONGEST_TRAINING_TEXT = 20_000
# Words in fewer training texts say nothing.
LEAST_TEXTS = 3
LEAST_DEVIATION = 4.0  # standard errors
# The fit ends when all misses are below this share of the total, or ``SETTLED`` steps change its cost by less than this share.
TOLERANCE = 1e-4
SETTLED = 10
# Misses that are reported, as a share of the total.
REPORTED = 1e-3
# Keeps steps short where memberships hardly differ between documents.
LEAST_SPREAD = 0.1
# How strongly rates are held near 1. Targets just out of reach would otherwise leave out nearly all documents.
HOLD = 1e-3


@dataclass
class Classifier:
    """Softmax regression on how strongly the words of a text lean to each domain."""

    domains: list[str]
    leanings: dict[str, np.ndarray]
    weights: np.ndarray

    def inputs(self, text: str) -> tuple[np.ndarray, int]:
        """Sum of the leanings of the text's distinct words, its length in logarithm, 1; its words."""
        words = text.split()
        known = [x for x in map(self.leanings.get, set(words)) if x is not None]
        total = np.sum(known, axis=0) if known else np.zeros(len(self.domains))
        return np.concatenate([np.clip(total, -10, 10), [np.log1p(len(words)), 1.0]]), len(words)


def _posterior(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def _leanings(texts: list[str], domain: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """Log ratios of the share of a domain's texts that hold a word to the mean share, for words
    whose share in some domain is too high for chance."""
    held = [Counter() for _ in range(k)]
    for text, d in zip(texts, domain, strict=True):
        held[d].update(set(text.split()))
    words = [w for w, n in sum(held, Counter()).items() if n >= LEAST_TEXTS]
    sizes = np.maximum(np.bincount(domain, minlength=k), 1)
    counts = np.array([[h[w] for h in held] for w in words], float).reshape(len(words), k)
    mean = counts.sum(axis=1, keepdims=True) / sizes.sum()
    expected = mean * sizes
    telling = ((counts - expected) / np.sqrt(expected + 1)).max(axis=1, initial=0) >= LEAST_DEVIATION
    ratio = np.log((counts + 0.5) / (sizes + 1)) - np.log((expected + 0.5) / (sizes + 1))
    return {w: r for w, r, t in zip(words, ratio, telling, strict=True) if t}


def learn(texts: list[str], domains: list[str], shares: dict[str, float]) -> Classifier:
    """Fit to texts of known domains; ``shares`` are the domains' shares among all labelled texts.

    Each half of the texts is judged by words learned from the other half, so that the regression sees
    how leanings look in new texts.
    """
    names = sorted(shares)
    y, half = np.array([names.index(d) for d in domains], np.int64), np.arange(len(texts)) % 2
    x = np.zeros((len(texts), len(names) + 2))
    for h in (0, 1):
        rows = np.flatnonzero(half != h)
        other = Classifier(names, _leanings([texts[i] for i in rows], y[rows], len(names)), np.zeros(0))
        for i in np.flatnonzero(half == h):
            x[i] = other.inputs(texts[i])[0]
    weight = (np.array([shares[n] for n in names]) / np.maximum(np.bincount(y, minlength=len(names)), 1))[y]
    weight /= weight.sum()
    known = np.eye(len(names))[y]
    w = np.zeros((x.shape[1], len(names)))
    scale = 1 / np.maximum((x**2).max(axis=0, initial=0), 1.0)[:, None]
    speed = np.zeros_like(w)
    for _ in range(3000):  # gradient descent with momentum
        speed = 0.95 * speed - 0.5 * scale * (x.T @ (weight[:, None] * (_posterior(x @ w) - known)) + 1e-4 * w)
        w += speed
    return Classifier(names, _leanings(texts, y, len(names)), w)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, domain_col: str, per_domain: int = TEXTS_PER_DOMAIN) -> tuple[list[str], list[str], dict[str, float]]:
    """Texts, their domains and the domains' shares: at most ``per_domain`` texts of each domain.

    Only texts of up to ``LONGEST_TRAINING_TEXT`` letters take part. Labels with a null id or domain are
    left out; an id labelled more than once takes its first domain in alphabetical order.
    """
    marked = labels.filter(F.col(id_col).isNotNull() & F.col(domain_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(domain_col).alias("domain"))
    shares = {r.domain: float(r["count"]) for r in marked.groupBy("domain").count().collect()}
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    usable = texts.filter(F.length("text") <= LONGEST_TRAINING_TEXT).select("id").join(marked, "id")
    picked = [usable.filter(F.col("domain") == d).orderBy(F.xxhash64("id"), "id").limit(per_domain) for d in sorted(shares)]
    if not picked:
        return [], [], {}
    ids = picked[0]
    for more in picked[1:]:
        ids = ids.unionByName(more)
    rows = texts.join(ids.dropDuplicates(["id"]), "id").dropDuplicates(["id"]).orderBy("id").collect()
    return [r.text for r in rows], [r.domain for r in rows], shares


def memberships(docs: DataFrame, model: Classifier, id_col: str, text_col: str) -> DataFrame:
    """``id, words, member``: each document's word count and domain probabilities."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.inputs(t.as_py() or "") for t in batch.column(1)]
            member = _posterior(np.array([f[0] for f in found]).reshape(len(found), -1) @ own.weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[1] for f in found], pa.int64()), pa.array(member.tolist(), pa.list_(pa.float64()))], names=["id", "words", "member"]
            )

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(scan, "id long, words long, member array<double>")


@dataclass
class Step:
    """A push per domain, and how far the next step sets out beyond this one, in its direction."""

    push: np.ndarray
    beyond: float


def _rates(member: np.ndarray, steps: list[Step]) -> tuple[np.ndarray, np.ndarray]:
    """Nonnegative rates after ``steps``, from 1 each, and the point of the next step."""
    rate = point = np.ones(len(member))
    for step in steps:
        moved = np.maximum(0.0, point - member @ step.push - HOLD * (point - 1))
        rate, point = moved, moved + step.beyond * (moved - rate)
    return rate, point


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("member").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def fit_steps(members: DataFrame, targets: np.ndarray) -> list[Step]:
    """The gradient steps that bring the expected words per domain to ``targets``.

    Minimises the squared misses, weighed by the inverse of how much domains share documents: then few steps
    do if no rate has to be raised to 0. Steps gather speed, and lose it when the cost grows. Where no rates
    can meet the targets, the fit ends close to them and logs a warning with the shares reached.
    """
    k = len(targets)

    def sums(size: int, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                total += of(_matrix(batch), batch.column("words").to_numpy().astype(float)).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

        found = members.select("words", "member").mapInArrow(scan, "total array<double>")
        return np.array([t or 0.0 for t in found.agg(*[F.sum(F.get("total", F.lit(i))) for i in range(size)]).first()])

    overlap = sums(k * k, lambda member, words: (member * words[:, None]).T @ member).reshape(k, k)
    if not overlap.any() or not targets.sum():
        return []
    weigh = np.linalg.inv(overlap + LEAST_SPREAD * np.trace(overlap) / k * np.eye(k))
    steps: list[Step] = []
    costs, since = [np.inf] * SETTLED, 0

    def state(member: np.ndarray, words: np.ndarray) -> np.ndarray:
        rate, point = _rates(member, steps)
        return np.concatenate([(words * rate) @ member, (words * point) @ member, [words @ (rate - 1) ** 2]])

    while True:
        found = sums(2 * k + 1, state)
        miss = found[:k] - targets
        cost = float(miss @ weigh @ miss + HOLD * found[-1])
        if np.abs(miss).max() < TOLERANCE * targets.sum() or costs[-SETTLED] - cost < TOLERANCE * cost:
            break
        since = 0 if cost > costs[-1] else since + 1
        costs.append(cost)
        steps.append(Step(weigh @ (found[k : 2 * k] - targets), since / (since + 3)))
    if np.abs(miss).max() > REPORTED * targets.sum():
        logging.getLogger(__name__).warning("the mix misses its target shares %s; it has %s", targets / targets.sum(), found[:k] / targets.sum())
    return steps


def mix(docs: DataFrame, model: Classifier, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, words, membership, rate, copies`` for every row of ``docs``.

    The mix is as long as ``docs`` and takes the share ``weights[d]`` of its words from domain d.
    ``copies`` is the rate rounded up or down, by chance fixed by the id, so that the mean is the rate.
    Null and empty texts have no words and the memberships of an unknown text. Repeated rows keep
    their repeats; other columns are ignored.
    """
    if set(weights) - set(model.domains):
        raise ValueError(f"no labelled text of {sorted(set(weights) - set(model.domains))}")
    members = written(memberships(docs, model, id_col, text_col), f"{new_run_dir(docs.sparkSession, 'mixing')}/members")
    total = members.agg(F.sum("words")).first()[0] or 0
    share = np.array([weights.get(d, 0.0) for d in model.domains])
    steps = fit_steps(members, share / share.sum() * total)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_matrix(batch), steps)[0])], names=["id", "words", "member", "rate"])

    rated = members.mapInArrow(scan, "id long, words long, member array<double>, rate double")
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), "member")
    return rated.select(F.col("id").alias(id_col), "words", named.alias("membership"), "rate", F.floor(F.col("rate") + chance).alias("copies"))
