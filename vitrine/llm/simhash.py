"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are computed document by document. Two fingerprints within ``radius`` bits of each
other agree on at least ``BLOCKS - radius`` of their blocks, so fingerprints meet in buckets keyed
by every such choice of blocks. Inside a bucket they are compared bit-sliced: bit plane k holds bit k
of all fingerprints, a whole bucket is compared with itself shifted by one row, two rows and so on,
carry-save counters add up the differing bits of all pairs at once, and a shift is abandoned as
soon as every pair exceeds the radius. A bucket reports a spanning forest of its links, not the
links, and components are found from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.session import new_run_dir, written

BITS = 64
BLOCKS = 4
SEED = 42
# Buckets beyond this many fingerprints are dealt over several tasks, pair of slices by pair.
BUCKET_ROWS = 4096
# Rows compared at once; small buckets share a comparison.
ROWS_AT_ONCE = 1 << 15
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text: a bit is set when over half the hashes have it."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)],
        dtype="<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255
    set_in = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:  # byte counters hold 255 rows
        set_in += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(bits), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fp`` (fp as a signed long) for every document; null and empty texts get zero."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["id", "fp"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return texts.mapInArrow(scan, "id long, fp long")


def _set_rows(mask: int, n: int) -> np.ndarray:
    """The positions of the set bits of ``mask``."""
    packed = np.frombuffer(mask.to_bytes((n + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def bucket_links(group: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs (i, j) forming a spanning forest of the links inside every group.

    ``group`` is sorted, ``fps`` holds unsigned 64-bit fingerprints. Rows of one group link when
    their fingerprints differ in at most ``radius`` bits.
    """
    n = len(fps)
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(row.tobytes(), "little") for row in np.packbits(bits.T, axis=1, bitorder="little")]
    counter_bits = max(1, radius.bit_length())
    start = (1 << counter_bits) - 1 - radius  # a counter overflows at the first bit beyond the radius
    root, left, right = np.arange(n), [], []
    shift = 0
    while True:
        shift += 1
        same = group[shift:] == group[:-shift]
        if shift >= n or not same.any():
            break
        live = int.from_bytes(np.packbits(same, bitorder="little").tobytes(), "little")
        counters = [live if start >> k & 1 else 0 for k in range(counter_bits)]
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & live
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            live &= ~carry
            if not live:
                break
        if not live:
            continue
        low = _set_rows(live, n)
        fresh = low[root[low] != root[low + shift]]
        for i in fresh.tolist():
            a, b = i, i + shift
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + shift)
        if len(fresh):
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return np.array(left, np.int64), np.array(right, np.int64)


def _bucket_forest(radius: int):
    """Link rows ``bucket, fp, rep`` sorted by bucket; a bucket may span Arrow batches."""

    def linked(bucket: np.ndarray, fp: np.ndarray, rep: np.ndarray) -> pa.RecordBatch:
        i, j = bucket_links(bucket, fp.view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(rep[i]), pa.array(rep[j])], names=["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append([batch.column(k).to_numpy() for k in range(3)])
            rows += batch.num_rows
            if rows < ROWS_AT_ONCE:
                continue
            bucket, fp, rep = (np.concatenate(c) for c in zip(*held, strict=True))
            cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if cut:
                yield linked(bucket[:cut], fp[:cut], rep[:cut])
            held, rows = [[bucket[cut:], fp[cut:], rep[cut:]]], len(bucket) - cut
        if rows:
            yield linked(*(np.concatenate(c) for c in zip(*held, strict=True)))

    return scan


def near_links(distinct: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``a, b``: pairs of ``rep`` that connect all fingerprints within ``radius`` bits.

    ``distinct`` has one row ``fp, rep`` per fingerprint. Every linked pair is connected through the
    pairs returned. Buckets of more than ``bucket_rows`` fingerprints are cut into slices by hash and
    every two slices meet in a task of their own.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be between 0 and {BLOCKS - 1}")
    width = BITS // BLOCKS
    masks = [sum(((1 << width) - 1) << (width * k) for k in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    keyed = distinct.select("fp", "rep", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    slices = F.ceil(F.col("n") / bucket_rows)
    mine = F.pmod(F.xxhash64("fp"), slices)
    met = keyed.join(sizes, "key").select("key", "fp", "rep", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("other"))
    cells = met.select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"), "fp", "rep")
    return cells.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_forest(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are
    ``shingle_words`` words joined by a space, repeats included, or the whole text if it is shorter.
    ``fingerprint`` is 16 hex digits; texts without words (null, empty) have fingerprint zero and are
    linked like any other. ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits. Repeated rows keep their repeats; a null id stays null and has no
    part in choosing the smallest id, so a group of null ids alone has a null component. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "simhash")
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), f"{work}/prints")
    distinct = written(prints.groupBy("fp").agg(F.min("id").alias("rep")).filter("rep is not null"), f"{work}/distinct")
    groups = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "rep")
    components = distinct.join(groups, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(components, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
