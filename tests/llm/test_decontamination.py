import random
from itertools import combinations

from pyspark.sql import functions as F

from vitrine.llm import decontamination
from vitrine.llm.decontamination import find_leaks, without_leaks


def test_leaks_with_replaced_words_are_found(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    items = [[word() for _ in range(30)] for _ in range(6)]
    own = [[word() for _ in range(200)] for _ in range(40)]
    expected = set()
    for k, doc in enumerate(own):
        item = list(items[k % 6])
        changed = (k // 6) * 2  # words replaced, spread over the passage
        for i in range(changed):
            item[(i * 30 // max(1, changed)) + 1] = "new"
        if k < 36:
            doc[50:50] = item if k % 2 else [w.upper() + "," for w in item]
            if changed <= 6:
                expected.add((k, k % 6, 30 - changed))
    rows = [(k, " ".join(d), 7) for k, d in enumerate(own)] + [(90, None, 7), (91, "", 7), (None, " ".join(items[0]), 7), (0, " ".join(own[0]), 7), (92, " ".join(items[3] + own[0] * 100), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long")
    tests = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(7, None), (8, "a b"), (None, "a"), (0, " ".join(items[0]))], "item_id long, text string")
    leaks = find_leaks(docs, tests)
    expected |= {(92, 3, 30), (92, 0, 30)}
    assert {(r.doc_id, r.item_id, r.matched) for r in leaks.collect()} == expected
    assert leaks.count() == len(expected)
    kept = without_leaks(docs, leaks)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len({e[0] for e in expected}) - 1
    assert find_leaks(docs.limit(0), tests).count() == find_leaks(docs, tests.limit(0)).count() == 0


def test_parts_and_edited_items_are_found(spark):
    words = [f"w{i}" for i in range(59)]
    other = [f"x{i}" for i in range(40)]
    items = {1: words, 2: [f"a{i}" for i in range(30)], 3: [f"b{i}" for i in range(10)], 4: [f"c{i}" for i in range(15)], 5: [f"d{i}" for i in range(6)], 6: ["e0", "e1"]}
    texts, expected = [], {}

    def add(text, item, matched):
        if matched:
            expected[len(texts), item] = matched
        texts.append(" ".join(other[:20] + text + other[20:]))

    add(words[:45], 1, 45)
    add(words[20:31], 1, 11)  # with two unequal words beside them 13, 84% of them equal
    add(words[20:30], 1, 0)
    a = items[2]
    add(a[:15] + ["new"] + a[15:], 2, 30)
    add(a[:15] + a[16:], 2, 29)
    add(a[:9] + ["new", "new"] + a[9:20] + a[21:], 2, 29)
    add(items[5], 5, 6)
    add(items[5][:3] + ["new"] + items[5][4:], 5, 5)
    add(items[6], 6, 2)
    add(["e0", "new", "e1"], 6, 0)
    for item, replaced in ((3, 2), (4, 3)):
        whole = items[item]
        for places in combinations(range(len(whole)), replaced):
            add(["new" if i in places else w for i, w in enumerate(whole)], item, len(whole) - replaced)
    add(["new" if i in (1, 4, 7) else w for i, w in enumerate(items[3])], 3, 0)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(k, " ".join(i)) for k, i in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.matched for r in find_leaks(docs, tests).collect()} == expected


def test_a_word_repeated_throughout_a_long_text(spark):
    run = ["x"] * 9
    items = {1: ["a", "b", *run, "c", "d"], 2: [*run, "y"], 3: run}
    docs = [(0, " ".join(["x"] * 200_000)), (1, " ".join(["x"] * 100_000 + items[1] + ["x"] * 50_000)), (2, " ".join(["x", "z"] * 60_000))]
    tests = spark.createDataFrame([(k, " ".join(i)) for k, i in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), tests).collect()}
    assert got == {(0, 2): 9, (0, 3): 9, (1, 1): 13, (1, 2): 9, (1, 3): 9}


def most_equal_words(item, doc):
    """All alignments of all passages of ``item`` with all passages of ``doc``, one cell at a time."""
    best = 0
    for first in range(len(item)):
        # (length of the item's passage, equal words, unequal words) by the document's place
        row = {(p, 0, 0) for p in range(len(doc) + 1)}
        cells = {p: {(0, 0)} for p in range(len(doc) + 1)}
        for n, word in enumerate(item[first:], 1):
            after = {p: {(e, u + 1) for e, u in cells[p]} for p in cells}
            for p in range(len(doc)):
                after[p + 1] |= {(e + (word == doc[p]), u + (word != doc[p])) for e, u in cells[p]}
            for p in range(len(doc)):
                after[p + 1] |= {(e, u + 1) for e, u in after[p] if e}
            cells = {p: {(e, u) for e, u in c if u <= 3} for p, c in after.items()}
            if n >= min(len(item), 13):
                best = max([best, *(e for c in cells.values() for e, u in c if 4 * u <= e)])
    return best


def test_equals_brute_force_on_small_alphabets(spark):
    r = random.Random(8)
    items = {k: [r.choice("abcdefghijkl") for _ in range(r.randrange(6, 16))] for k in range(8)}
    docs = {}
    for k in range(40):
        text = [r.choice("abcdefghijkl") for _ in range(12)]
        part = list(items[k % 8])
        for _ in range(r.randrange(4)):
            at = r.randrange(len(part))
            part[at : at + r.randrange(2)] = r.choice(([], ["new"]))
        docs[k] = text[:6] + part + text[6:]
    frame = lambda rows, schema: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], schema)
    got = {(r.doc_id, r.item_id): r.matched for r in find_leaks(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string")).collect()}
    expected = {(d, i): most_equal_words(item, doc) for d, doc in docs.items() for i, item in items.items()}
    assert got == {pair: n for pair, n in expected.items() if n}


def test_seed_map_stands_once_in_a_plan(spark, monkeypatch):
    # Spark's driver keeps a description of each plan with every literal in full.
    marker, plans = "7770777", []
    seed_map, written = decontamination._bit_map, decontamination.written

    def marked_map(*args):
        marks, bits = seed_map(*args)
        return F.concat(marks, F.array(F.lit(int(marker)).cast("long"))), bits

    def noted(df, location):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return written(df, location)

    monkeypatch.setattr(decontamination, "_bit_map", marked_map)
    monkeypatch.setattr(decontamination, "written", noted)
    text = "one two three four five six seven"  # made up
    found = decontamination.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(5, text)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 7, 7)]
    assert sum(plan.count(marker) for plan in plans) == 1


def test_documents_are_tested_row_by_row(spark, monkeypatch):
    # Spark compiles the tests of rows, but not functions over the elements of an array.
    lines, written = [], decontamination.written

    def noted(df, location):
        lines.extend(df._jdf.queryExecution().analyzed().toString().splitlines())
        return written(df, location)

    monkeypatch.setattr(decontamination, "written", noted)
    text = "one two three four five six seven"  # made up
    found = decontamination.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(5, text)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 7, 7)]
    tests = [line for line in lines if "getbit(" in line]
    assert tests and not any("lambda" in line for line in tests)


def test_only_words_near_hits_are_kept(spark, monkeypatch):
    kept, written = [], decontamination.written

    def noted(df, location):
        rows = written(df, location)
        kept.extend(rows.select(F.size("doc_words")).collect() if "doc_words" in rows.columns else [])
        return rows

    monkeypatch.setattr(decontamination, "written", noted)
    item, other = [f"a{i}" for i in range(40)], [f"x{i}" for i in range(6000)]
    texts = [
        (1, other[:4000] + item + other[4000:]),
        (1, item[20:] + other),  # the same id with another text, cut off at its beginning
        (2, other + item[:15]),  # cut off at its end
        (2, other + item[:15]),
        (3, other + item[:20] + ["new"] + item[21:]),
        (4, item[5:15]),  # too few words
        (None, item),
        (5, other),
    ]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts] + [(6, None), (7, "")], "doc_id long, text string")
    tests = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    got = sorted(tuple(r) for r in find_leaks(docs, tests).collect())
    assert got == [(1, 9, 40, 40), (2, 9, 15, 40), (3, 9, 39, 40)]
    assert kept and max(n for (n,) in kept) <= 1.5 * len(item)


def test_words_between_far_hits(spark):
    items = {1: [f"a{i}" for i in range(20)], 2: [f"b{i}" for i in range(60)]}
    other = [f"x{i}" for i in range(3000)]
    text = other[:5] + items[2][:30] + ["new"] + items[2][30:] + other[5:] + items[1] + other[:9] + items[2][10:40]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    tests = spark.createDataFrame([(k, " ".join(i)) for k, i in items.items()], "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, tests).collect()) == [(1, 1, 20, 20), (1, 2, 60, 60)]
