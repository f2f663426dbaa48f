"""Personal data in texts: known forms by pattern, further identifiers by the company they keep.

E-mail addresses, ip addresses, card and phone numbers are matched by their form. They are the seeds:
every other value with digits is an instance, tied to the patterns of all places it occurs in (the word
before it, how it begins, and its make-up). Scores pass to and fro between patterns and instances;
identifiers in patterns of high score are found although no form describes them, and then wherever else
they occur. Everything runs as column expressions, and positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written

# The guards before the first character keep a match from being tried at every place of a long run;
# \G lets a match follow right after another.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"  # runs of fewer digits are no cards
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word with a digit, and the end of what stands before it.
INSTANCE = r"(?:\G|(?<![^\x20\x09-\x0D]))[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
KINDS = ("email", "ip", "card", "phone", "identifier")
SPAN = "struct<start:int,kind:int,end:int,value:string>"
# Values of fewer digits or characters often mean something else in another place.
TELLING_DIGITS, TELLING_LENGTH = 3, 8
ROUNDS = 4
PRIOR = 3.0
LEAST_SCORE = 0.6


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` in order, as an array of ``SPAN``."""
    # What lies between the matches gives their places.
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), none, step, lambda acc: acc["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_spans(text: Column) -> Column:
    """E-mail, ip, card and phone spans, kind by kind; text must be a column, not an expression."""
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    fits = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda p: small(p) & (F.right(p, F.lit(3)).cast("int") <= 255)),
        "card": lambda s: F.length(_digits(s["value"])).between(12, 19) & _passes_luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }
    marks = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    none = F.array().cast(f"array<{SPAN}>")
    digit = text.rlike("[0-9]")
    found = []
    for k, (kind, pattern) in enumerate(zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=False)):
        possible = text.contains(marks[kind]) if kind == "email" else text.contains(marks[kind]) & digit
        found.append(F.when(possible, F.filter(matches(text, pattern, k), fits[kind])).otherwise(none))
    return F.concat(*found)


def _patterns(before: Column, value: Column) -> Column:
    """The patterns of an instance: the word before it, its beginning, its make-up."""
    word = F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
    make_up = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), "[0-9]+", "9"), '.,;:!?"', "")
    make_up = F.when(F.length(make_up) > 4, "mixed").otherwise(make_up)
    return F.array(
        F.concat(F.lit("after "), F.lower(word)),
        F.concat(F.lit("begins "), F.substring(F.regexp_extract(value, "^[^0-9]*", 0), 1, 4)),
        F.concat(F.lit("make-up "), make_up, F.lit(" "), F.length(value).cast("string")),
    )


def _instances(spans: DataFrame) -> DataFrame:
    """``id, start, end, value, telling, patterns, seed`` of every word with digits; ``value`` is a hash."""
    # Seeds enter with the word they stand in.
    rows = spans.select("id", "known", F.explode("words").alias("w"))
    seed = F.exists("known", lambda s: (s["start"] < F.col("w.end")) & (s["end"] > F.col("w.start")))
    bare = F.regexp_replace(F.lower("w.value"), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    telling = (F.length("bare") >= TELLING_LENGTH) & (F.length(_digits(F.col("bare"))) >= TELLING_DIGITS)
    rows = rows.withColumn("seed", seed).withColumn("bare", bare)
    return rows.select("id", "w.start", "w.end", F.xxhash64("bare").alias("value"), telling.alias("telling"), _patterns(F.col("w.before"), F.col("w.value")).alias("patterns"), "seed")


def trusted_values(instances: DataFrame, work: str) -> DataFrame:
    """``value`` of the instances that are identifiers, by ``ROUNDS`` of passing scores.

    A pattern scores the mean of its instances, held back by ``PRIOR`` instances of score 0; a place
    scores the mean of its two best patterns. Seeds score 1, other instances as much as their best
    place. Values that are not telling look like any number: they lend nothing to patterns, and score by
    the word before alone, the mean of all their places.
    """
    links = written(instances.groupBy("value", "telling", "patterns", "seed").agg(F.count(F.lit(1)).alias("n")), f"{work}/links")
    others = links.filter("not seed")
    lent = F.when(F.col("seed") | F.col("telling"), F.col("n")).otherwise(0).alias("n")
    scored = links.select("patterns", lent, F.col("seed").cast("double").alias("score"))
    for turn in range(ROUNDS):
        places = written(scored.groupBy("patterns").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("score")).alias("total")), f"{work}/places-{turn}")
        each = places.select("patterns", "n", "total", F.explode("patterns").alias("pattern"))
        trust = each.groupBy("pattern").agg((F.sum("total") / (F.sum("n") + PRIOR)).alias("trust"))
        best = F.slice(F.sort_array(F.collect_list("trust"), asc=False), 1, 2)
        after = F.col("pattern").startswith("after ")
        here = each.join(trust, "pattern").groupBy("patterns").agg(
            ((F.get(best, F.lit(0)) + F.get(best, F.lit(1))) / 2).alias("here"),
            F.max(F.when(after, F.col("trust"))).alias("by_word"),
        )
        score = F.when(F.first("telling"), F.max("here")).otherwise(F.sum(F.col("n") * F.col("by_word")) / F.sum("n"))
        values = written(others.join(here, "patterns").groupBy("value").agg(score.alias("score")), f"{work}/values-{turn}")
        seeds = links.filter("seed").select("patterns", "n", F.lit(1.0).alias("score"))
        scored = seeds.unionByName(others.join(values, "value").select("patterns", lent, "score"))
    return values.filter(F.col("score") >= LEAST_SCORE).select("value")


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans`` for every row of ``docs``: all personal data in its whole text.

    ``spans`` is an array of ``start, kind, end`` sorted in that order; ``kind`` is an index into
    ``KINDS``, ``end`` is exclusive. Null and empty texts have none. Repeated rows keep their repeats,
    a null id is kept, other columns are ignored.
    """
    work = new_run_dir(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    around = lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), w["value"].alias("value"),
        F.substring(F.col("text"), F.greatest(w["start"] - 40, F.lit(0)) + 1, F.least(w["start"], F.lit(40))).alias("before"),
    )
    words = F.when(F.col("text").rlike("[0-9]"), F.transform(matches(F.col("text"), INSTANCE, 4), around))
    spans = written(texts.select("id", F.monotonically_increasing_id().alias("row"), known_spans(F.col("text")).alias("known"), words.alias("words")), f"{work}/spans")
    instances = _instances(spans.withColumn("id", F.col("row")).filter("words is not null"))
    trusted = trusted_values(instances, work)
    more = instances.filter("not seed").join(trusted, "value").groupBy(F.col("id").alias("row")).agg(
        F.collect_list(F.struct("start", F.lit(4).alias("kind"), "end")).alias("more")
    )
    known = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    every = F.array_sort(F.concat(known, F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return spans.join(more, "row", "left").select(F.col("id").alias(id_col), every.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*map(F.lit, KINDS))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        out = F.when(fresh, F.concat(acc["out"], gap, F.lit("["), F.get(names, s["kind"]), F.lit("]"))).otherwise(acc["out"])
        return F.struct(F.greatest(s["end"], acc["at"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))).otherwise(text)
