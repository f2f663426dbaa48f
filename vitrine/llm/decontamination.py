"""Documents that hold benchmark passages, found by spaced seeds.

A seed is the hash of four words in a row, one word between them left out or none. If at least four of
five words of two texts are equal, some stretch of five has one difference at most, so the texts share
a seed, whether words were replaced, added or left out. A bit map of the benchmark's seeds tells which
documents can hold any; only their seeds are joined with the benchmark's, and from every hit the two
texts are aligned in both directions. Of a document, only the words that its hits can reach are moved for
that. Words are runs of letters and digits in lower case. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written

# Word offsets that count. The first always does.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SEED_WORDS = 4
LEAST_SHARE = 0.8
# So many words in a row of a longer item are as telling as a whole item.
LEAST_PASSAGE = 13
# Up to this many seeds of the benchmark, or ids of documents, are sent to every task; beyond, both sides are shuffled.
BROADCAST_ROWS = 2_000_000
# Bits of the map of seeds, per seed and at most, and how many of them a seed sets. Of other seeds one in a
# million passes, so that few documents without any seed of the benchmark do.
BITS_PER_SEED = 64
MOST_BITS = 1 << 26
PROBES = 6
# A hit as one number: place in the document times this, plus place in the item.
PLACE = 1 << 24
# An alignment as one number: its score times this, plus its equal words.
SCORE = 1 << 24


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _masks(short: list[int]) -> list[tuple[int, ...]]:
    return [*MASKS, *[tuple(range(n)) for n in short]]


def _each_place(words: Column, mask: tuple[int, ...], use, kind: str) -> Column:
    """``use(place, seed)`` for every place of ``words`` at which ``mask`` fits."""
    places = F.size(words) - mask[-1]
    seed = lambda i: F.xxhash64(*[F.get(words, i + o) for o in mask])
    return F.when(places > 0, F.transform(F.sequence(F.lit(0), places - 1), lambda i: use(i, seed(i)))).otherwise(F.array().cast(kind))


def _seeds(words: Column, short: list[int]) -> Column:
    """``at, seed`` of all positions; runs of fewer than ``SEED_WORDS`` words only of the lengths ``short``."""
    both = lambda i, seed: F.struct(i.alias("at"), seed.alias("seed"))
    return F.concat(*[_each_place(words, mask, both, "array<struct<at:int,seed:bigint>>") for mask in _masks(short)])


def _bit(seed: Column, probe: int, bits: int) -> tuple[Column, Column]:
    """Which number of the map a probe looks at, and which of its 64 bits."""
    turned = F.shiftleft(seed, 11 * probe).bitwiseXOR(F.shiftrightunsigned(seed, 64 - 11 * probe)) if probe else seed
    return F.shiftrightunsigned(turned, 64 - (bits // 64).bit_length() + 1).cast("int"), turned.bitwiseAND(F.lit(63)).cast("int")


def _bit_map(seeds: DataFrame, n: int) -> tuple[Column, int]:
    """A map of ``n`` seeds as numbers of 64 bits, and its size in bits."""
    bits = min(MOST_BITS, max(128, 1 << (BITS_PER_SEED * n).bit_length()))
    places = seeds.select(F.explode(F.array(*[F.struct(*[c.alias(name) for c, name in zip(_bit(F.col("seed"), probe, bits), ("number", "bit"), strict=True)]) for probe in range(PROBES)])).alias("p"))
    marked = places.groupBy("p.number").agg(F.bit_or(F.expr("shiftleft(1L, p.bit)")).alias("marks"))
    marks = [0] * (bits // 64)
    for row in marked.collect():
        marks[row.number] = row.marks
    return F.split(F.lit(",".join(map(str, marks))), ",").cast("array<bigint>"), bits


def _marked(seed: Column, marks: Column, bits: int) -> Column:
    found = F.lit(True)
    for probe in range(PROBES):
        number, bit = _bit(seed, probe, bits)
        test = F.getbit(F.get(marks, number), bit) == 1
        found = test if not probe else found & test
    return found


def _marked_places(texts: DataFrame, marks: DataFrame, bits: int, masks: list[tuple[int, ...]], reach: int) -> DataFrame:
    """``id, text_version, seed, at``: the places of texts whose seeds the map ``marks`` has.

    Of places with the same seed and the same ``reach`` words on both sides only the first is there: all of them
    would be aligned alike. A word repeated throughout a text has one such place, not thousands.

    Every place is a row: Spark compiles tests of rows, but not functions over the elements of an array, which
    take longer. The places of a text end up in one partition.
    """
    words = texts.select("id", "text_version", word_hashes(F.col("text")).alias("words")).crossJoin(F.broadcast(marks))
    places = words.select("id", "text_version", "marks", "words", F.posexplode("words").alias("at", "word"))
    word = lambda o: F.get("words", F.col("at") + o) if o else F.col("word")
    each = F.array(*[F.when(word(mask[-1]).isNotNull(), F.xxhash64(*[word(o) for o in mask])) for mask in masks])
    found = places.select("id", "text_version", "marks", "words", "at", F.explode(each).alias("seed"))
    found = found.filter(F.col("seed").isNotNull() & _marked(F.col("seed"), F.col("marks"), bits))
    first = F.greatest(F.col("at") - reach, F.lit(0))
    around = F.xxhash64(F.col("at") - first, F.slice("words", first + 1, F.col("at") - first + reach))
    found = found.select("id", "text_version", "seed", "at", around.alias("around")).repartition("id", "text_version")
    return found.groupBy("id", "text_version", "seed", "around").agg(F.min("at").alias("at")).drop("around")


def _window(hit: Column, item: Column) -> list[Column]:
    """The words of the document before and from ``hit`` on that an alignment with ``item`` can reach.

    ``doc_words`` has the document's words from place ``low`` on.
    """
    at, item_at = F.floor(hit / F.lit(PLACE)).cast("int") - F.col("low"), (hit % F.lit(PLACE)).cast("int")
    reach = F.floor(F.size(item) / 4).cast("int")
    first = F.greatest(at - item_at - reach, F.lit(0))
    return [F.slice("doc_words", first + 1, at - first), F.slice("doc_words", at + 2, F.size(item) - item_at - 1 + reach)]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _best_starts(item: Column, near: Column, reach: Column, equal: Column, unequal: Column) -> Column:
    """For the first 0, 1, 2, ... words of ``item``: the best alignment with the beginning of ``near``.

    Cell ``reach + k`` of the state stands for ``k`` more words used of ``near`` than of ``item``.
    """
    never = F.lit(-(1 << 60))
    begin = F.transform(F.sequence(-reach, reach), lambda k: F.when(k >= 0, k * unequal).otherwise(never))

    def step(state: Column, j: Column) -> Column:
        def use_word(value: Column, c: Column) -> Column:
            same = F.get(near, F.greatest(j + c - reach, F.lit(0))) == F.get(item, j)
            left_out = F.coalesce(F.get(state["cells"], c + 1), never) + unequal
            return F.greatest(value + F.when(same, equal).otherwise(unequal), left_out)

        # Words added in the document: any cell before, less what the words between cost.
        level = F.transform(F.transform(state["cells"], use_word), lambda v, c: v - c * unequal)
        cells = _let(level, lambda l: F.transform(l, lambda v, c: F.array_max(F.slice(l, F.lit(1), c + 1)) + c * unequal))
        return _let(cells, lambda s: F.struct(s.alias("cells"), F.concat(state["best"], F.array(F.array_max(s))).alias("best")))

    places = F.filter(F.sequence(F.lit(0), F.size(item)), lambda j: j < F.size(item))
    start = F.struct(begin.alias("cells"), F.array(F.lit(0).cast("long")).alias("best"))
    return F.aggregate(places, start, step, lambda state: state["best"])


def _matched(hit: Column, least_share: float) -> Column:
    """Most equal words of a passage around ``hit`` that is long enough and alike enough; null without one."""
    equal = F.lit(round(100 * (1 - least_share)) * SCORE + 1).cast("long")
    unequal = F.lit(-round(100 * least_share) * SCORE).cast("long")
    words = F.size(hit["before"]) + F.size(hit["after"]) + 1
    needed = F.least(words, F.lit(LEAST_PASSAGE))
    reach = F.floor(words / 4).cast("int")
    starts = [_best_starts(hit[side], hit[f"near_{side}"], reach, equal, unequal) for side in ("before", "after")]

    def join(both: Column) -> Column:
        def with_before(x: Column, i: Column) -> Column:
            enough = lambda y, j: F.when((i + j + 1 >= needed) & (x + y + equal >= 0), (x + y + equal) % SCORE)
            return F.array_max(F.transform(both["after"], enough))

        return F.array_max(F.transform(both["before"], with_before))

    aligned = _let(F.struct(starts[0].alias("before"), starts[1].alias("after")), join)
    whole = [hit[side] == F.slice(hit[f"near_{side}"], F.lit(1), F.size(hit[side])) for side in ("before", "after")]
    # Too few of the item's words anywhere near need no alignment.
    near = F.concat(hit["near_before"], hit["near_after"])
    there = sum((F.size(F.filter(hit[side], lambda w: F.array_contains(near, w))) for side in ("before", "after")), F.lit(1))
    return F.when(whole[0] & whole[1], words.cast("long")).when(there >= F.ceil(needed * F.lit(least_share)), aligned)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """``<id_col>, <item_col>, matched, words``: the benchmark items that documents hold.

    An item of ``words`` words counts as held if the document has a passage of it, or all of it, in
    which ``least_share`` (0.8 or more) of the words are equal; words replaced, added and left out are
    unequal. A passage has ``LEAST_PASSAGE`` words at least; shorter items must be there as a whole.
    ``matched`` is the most equal words of such a passage. One row per document and item. Null and
    empty texts match nothing. Rows with a null id are ignored, repeated rows count once, other columns
    are ignored.
    """
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), word_hashes(F.col(f"`{item_text_col}`")).alias("item_words"))
    items = items.filter(F.col("item").isNotNull() & (F.coalesce(F.col(f"`{item_text_col}`"), F.lit("")).rlike(r"[\p{L}\p{N}]"))).distinct()
    short = sorted(r[0] for r in items.select(F.size("item_words")).filter(F.size("item_words") < SEED_WORDS).distinct().collect())
    items = items.withColumn("version", F.xxhash64("item_words"))
    seeds = items.select("item", "version", F.size("item_words").alias("words"), F.explode(_seeds(F.col("item_words"), short)).alias("s"))
    seeds = seeds.select("item", "version", "words", F.col("s.at").alias("item_at"), "s.seed").distinct()
    work = new_run_dir(docs.sparkSession, "leaks")
    seeds = written(seeds, f"{work}/seeds")
    n_seeds = seeds.count()
    reach = items.agg(F.coalesce(F.max(F.size("item_words")), F.lit(0))).first()[0] * 5 // 4 + 1
    text = F.col(f"`{text_col}`")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_version")).filter("id is not null and text is not null")
    marks, bits = _bit_map(seeds.select("seed"), n_seeds)
    # The map stands in one plan, once, and is a row for the others: Spark's driver keeps descriptions of plans,
    # which spell out every literal wherever it is used.
    marks = written(docs.sparkSession.range(1).select(marks.alias("marks")), f"{work}/marks")
    few = lambda rows, n: F.broadcast(rows) if n <= BROADCAST_ROWS else rows
    hits = _marked_places(texts, marks, bits, _masks(short), reach).join(few(seeds, n_seeds), "seed")
    # An alignment reaches a quarter of the item's words beyond both of its ends.
    begin, beyond = F.col("at") - F.col("item_at"), F.floor(F.col("words") / 4).cast("int")
    hits = hits.groupBy("id", "text_version", "item", "version").agg(
        F.collect_set(F.col("at") * F.lit(PLACE).cast("long") + F.col("item_at")).alias("hits"),
        F.min(begin - beyond).alias("low"),
        F.max(begin + F.col("words") + beyond).alias("high"),
    )
    # Hits one word after another are of one passage; the first of them stands for all.
    hits = written(hits.withColumn("hits", F.array_except("hits", F.transform("hits", lambda h: h + F.lit(PLACE + 1)))), f"{work}/hits")
    near = hits.groupBy("id", "text_version").agg(F.greatest(F.min("low"), F.lit(0)).alias("low"), F.max("high").alias("high"))
    near = written(near, f"{work}/near")
    # Written once, the words near hits are all that later steps read and shuffle of the documents.
    near_words = F.slice(word_hashes(F.col("text")), F.col("low") + 1, F.col("high") - F.col("low"))
    texts = texts.join(few(near, near.count()), ["id", "text_version"]).select("id", "text_version", "low", near_words.alias("doc_words"))
    texts = written(texts, f"{work}/texts")

    def around(h: Column) -> Column:
        item_at, item = (h % F.lit(PLACE)).cast("int"), F.col("item_words")
        near_before, near_after = _window(h, item)
        return F.struct(
            F.reverse(F.slice(item, F.lit(1), item_at)).alias("before"),
            F.slice(item, item_at + 2, F.size(item)).alias("after"),
            F.reverse(near_before).alias("near_before"),
            near_after.alias("near_after"),
        )

    found = texts.join(hits.drop("low", "high"), ["id", "text_version"]).join(items, ["item", "version"])
    found = found.select("id", "item", F.size("item_words").alias("words"), F.explode(F.transform("hits", around)).alias("hit"))
    held = found.select("id", "item", "words", _matched(F.col("hit"), least_share).alias("matched")).filter("matched is not null")
    return held.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("matched").cast("int").alias("matched"), F.max("words").alias("words"))


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")
