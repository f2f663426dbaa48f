"""Toxicity of whole texts by a bidirectional recurrent network over words and their characters.

Each word enters the network as how strongly it, and on average its letter groups, tend to occur in
toxic training texts. The network reads windows of ``WINDOW`` words, each overlapping the next by
half, pools their states by attention and gives each window a logit. A text's score rests on its most
toxic window, calibrated on the training texts.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import recurrent

WINDOW = 32
STEP = WINDOW // 2
LETTERS = 4
# Bounds of the training sample: texts of each label, and letters of a text that may enter it.
TEXTS_PER_LABEL = 1500
LONGEST_TRAINING_TEXT = 20_000
CLEAN_WINDOWS = 12_000
# Words whose inputs a task remembers, and windows it scores at once.
REMEMBERED = 400_000
WINDOWS_AT_ONCE = 4096
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def _letter_groups(word: str) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + LETTERS] for i in range(max(1, len(marked) - LETTERS + 1))]


@dataclass
class Evidence:
    """How far words and letter groups lean to toxic texts; 0 for those never seen."""

    words: dict[str, float]
    groups: dict[str, float]


class Inputs:
    """Numbers the words it meets and keeps the network's inputs for each; number 0 is padding."""

    def __init__(self, evidence: Evidence):
        self.evidence = evidence
        self.known: dict[str, int] = {}
        self.values = array("f", (0.0, 0.0, 0.0))

    def steps(self, words: list[str]) -> np.ndarray:
        known = self.known
        steps = list(map(known.get, words))
        if None in steps:
            of_word, of_group, values = self.evidence.words.get, self.evidence.groups.get, self.values
            for word in words:
                if word not in known:
                    known[word] = len(values) // 3
                    bare = word.strip(EDGES)
                    groups = _letter_groups(bare)
                    values.extend((of_word(bare, 0.0), sum([of_group(g, 0.0) for g in groups]) / len(groups), 1.0))
            steps = list(map(known.get, words))
        return np.array(steps, np.int32)

    def table(self) -> np.ndarray:
        return np.array(self.values, np.float32).reshape(-1, 3)


def _lean(toxic: Counter, clean: Counter, texts: tuple[int, int]) -> dict[str, float]:
    """Texts with the item beyond those expected, in standard errors, relative to the sample's size."""
    share, scale = texts[0] / max(1, sum(texts)), 4 / max(1, texts[0]) ** 0.5
    out = {}
    for item in toxic.keys() | clean.keys():
        expected = (toxic[item] + clean[item]) * share
        value = (toxic[item] - expected) / (expected + 1) ** 0.5 * scale
        if abs(value) > 4e-3:
            out[item] = min(4.0, max(-2.0, value))
    return out


def _word_counts(texts: list[list[str]], labels: np.ndarray) -> list[Counter]:
    """Clean and toxic texts that hold each word; the number of texts is under the empty word."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, labels, strict=True):
        counts[int(label)].update({w.strip(EDGES) for w in text} | {""})
    return counts


def _evidence(counts: list[Counter]) -> Evidence:
    texts, groups = (counts[1][""], counts[0][""]), [Counter(), Counter()]
    for own, words in zip(groups, counts, strict=True):
        for word, n in words.items():
            for g in _letter_groups(word):
                own[g] += n
    return Evidence(_lean(counts[1], counts[0], texts), _lean(groups[1], groups[0], texts))


def window_starts(n: int) -> range:
    """First words of the windows that together cover ``n`` words, each half over the next."""
    return range(0, max(1, n - STEP), STEP)


class Scorer:
    """Scores texts window by window, remembering the inputs of words it has seen."""

    def __init__(self, model: Model, inputs: Inputs | None = None):
        self.model = model
        self.weights = {k: v.astype(np.float32) for k, v in model.weights.items()}
        self.inputs = inputs or Inputs(model.evidence)

    def top_logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest window logit and its number of windows; no windows without words."""
        if len(self.inputs.known) > REMEMBERED:
            self.inputs = Inputs(self.model.evidence)
        docs = [self.inputs.steps((t or "").lower().split()) for t in texts]
        counts = np.array([len(window_starts(len(d))) if len(d) else 0 for d in docs])
        flat = np.concatenate([*docs, np.zeros(WINDOW, np.int32)])
        ends = np.cumsum([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = (ends - [len(d) for d in docs])[owner] + nth * STEP
        top = np.full(len(docs), -np.inf)
        table = self.inputs.table()
        for low in range(0, len(owner), WINDOWS_AT_ONCE):
            part = slice(low, low + WINDOWS_AT_ONCE)
            at = start[part, None] + np.arange(WINDOW)
            real = at < ends[owner[part], None]
            steps = np.where(real, flat[np.minimum(at, len(flat) - 1)], 0)
            used, steps = np.unique(steps, return_inverse=True)
            found = recurrent.logits_of_known(self.weights, table[used], steps.reshape(real.shape), real)
            np.maximum.at(top, owner[part], found)
        return top, counts

    def scores(self, texts: list[str | None]) -> np.ndarray:
        top, counts = self.top_logits(texts)
        return self.model.calibrated(top, counts)


@dataclass
class Model:
    evidence: Evidence
    weights: dict[str, np.ndarray]
    calibration: np.ndarray

    def calibrated(self, top: np.ndarray, windows: np.ndarray) -> np.ndarray:
        some = windows > 0
        x = _calibration_inputs(np.where(some, top, 0), windows)
        return np.where(some, 1 / (1 + np.exp(-np.clip(x @ self.calibration, -30, 30))), 0.0)


def _calibration_inputs(top: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.stack([top, np.log1p(windows), np.ones(len(top))], axis=1)


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(b))
        b += np.linalg.solve(hessian, x.T @ (y - p) - 0.05 * b)
    return b


def fit(texts: list[str], labels: list[int], passes: int = 6) -> Model:
    """Train on texts labelled 0 or 1.

    Each half of the texts takes its word evidence from the other half, so that the network learns how
    evidence looks in texts it was not gathered from.
    """
    words, y = [t.lower().split() for t in texts], np.array(labels, np.int64)
    half = np.zeros(len(y), np.int64)
    for label in (0, 1):
        half[y == label] = np.arange((y == label).sum()) % 2
    counts = [_word_counts([w for w, h in zip(words, half, strict=True) if h != k], y[half != k]) for k in (0, 1)]
    crossed = [Inputs(_evidence(c)) for c in counts]
    x, mask, target = [], [], []
    clean = max(1, int(sum(len(window_starts(len(w))) for w, t in zip(words, y, strict=True) if not t) / CLEAN_WINDOWS))
    seen = 0
    for text, label, k in zip(words, y, half, strict=True):
        if not text:
            continue
        steps = crossed[k].steps(text)
        values = np.array([crossed[k].values[3 * i : 3 * i + 3] for i in steps.tolist()], float)
        starts = window_starts(len(text))
        if label:  # the window with most evidence stands for a toxic text
            starts = [max(starts, key=lambda s: float(np.exp(values[s : s + WINDOW, :2].sum(axis=1)).sum()))]
        for s in starts:
            seen += 1
            if not label and seen % clean:
                continue
            own = values[s : s + WINDOW]
            x.append(np.pad(own, ((0, WINDOW - len(own)), (0, 0))))
            mask.append(np.arange(WINDOW) < len(own))
            target.append(label)
    evidence = _evidence([a + b for a, b in zip(*counts, strict=True)])
    if len(set(target)) < 2:  # nothing to tell apart: the share of toxic texts, whatever the text
        share = (y.sum() + 0.5) / (len(y) + 1)
        return Model(evidence, recurrent.initial(3), np.array([0.0, 0.0, np.log(share / (1 - share))]))
    t = np.array(target, float)
    passes = max(passes, int(np.ceil(400 * 128 / len(t))))
    weights = recurrent.train(np.stack(x), np.stack(mask), t, np.where(t == 1, max(1.0, (1 - t).sum() / t.sum() / 4), 1.0), passes)
    top, windows = np.zeros(len(y)), np.zeros(len(y), np.int64)
    for k in (0, 1):
        rows = np.flatnonzero(half == k)
        top[rows], windows[rows] = Scorer(Model(crossed[k].evidence, weights, np.zeros(3)), crossed[k]).top_logits([texts[i] for i in rows])
    some = windows > 0
    return Model(evidence, weights, _calibrate(_calibration_inputs(top[some], windows[some]), y[some]))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = TEXTS_PER_LABEL) -> tuple[list[str], list[int]]:
    """At most ``per_label`` texts of each label, picked by the hash of their ids.

    Only texts of up to ``LONGEST_TRAINING_TEXT`` letters take part, which bounds what the driver
    holds. An id labelled more than once counts as toxic if any of its labels is 1.
    """
    marked = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    usable = texts.filter(F.length("text") <= LONGEST_TRAINING_TEXT).select("id").join(marked, "id")
    picked = [usable.filter(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(per_label) for v in (0, 1)]
    ids = picked[0].unionByName(picked[1]).dropDuplicates(["id"])
    rows = texts.filter("text is not null").join(ids, "id").dropDuplicates(["id"]).select("id", "text", "label").collect()
    rows.sort(key=lambda r: r.id)
    return [r.text for r in rows], [int(r.label) for r in rows]


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score, predicted`` for every row of ``docs``, all windows of whole texts read.

    ``score`` is between 0 and 1, ``predicted`` is 1 from 0.5 on. Null texts and texts without words
    score 0. Repeated rows keep their repeats; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                found = scorer.scores(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], names=["id", "score", "predicted"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(scan, "id long, score double, predicted int").withColumnRenamed("id", id_col)
