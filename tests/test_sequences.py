"""Chunked sequence steps agree with a plain per-key window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.sequences import hour_chunks, with_previous, with_running_sum


def test_chunked_previous_and_running_sum_match_window(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        seen = None if i % 97 == 0 else base + dt.timedelta(minutes=rng.randrange(0, 600))
        rows.append((key, i, seen, rng.choice(["a", "b", None]), rng.randrange(2)))
    df = spark.createDataFrame(rows, "k string, crawl_id long, seen_at timestamp, v string, n int")
    order = ["seen_at", "crawl_id"]
    w = Window.partitionBy("k").orderBy(F.col("seen_at").asc_nulls_last(), "crawl_id")
    want = {
        (r.k, r.crawl_id): (r.p, r.nx, r.s)
        for r in df.select(
            "k", "crawl_id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("nx"),
            F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        ).collect()
    }
    prev = with_previous(df, "k", order, hour_chunks("seen_at"), ["v"])
    nxt = with_previous(df, "k", order, hour_chunks("seen_at"), ["v"], reverse=True, prefix="next_")
    run = with_running_sum(df, "k", order, hour_chunks("seen_at"), "n", "s")
    got_prev = {(r.k, r.crawl_id): r.prev_v for r in prev.collect()}
    got_next = {(r.k, r.crawl_id): r.next_v for r in nxt.collect()}
    got_run = {(r.k, r.crawl_id): r.s for r in run.collect()}
    assert got_prev == {k: v[0] for k, v in want.items()}
    assert got_next == {k: v[1] for k, v in want.items()}
    assert got_run == {k: v[2] for k, v in want.items()}
    firsts = {(r.k, r.crawl_id) for r in prev.filter(~F.col("prev_exists")).collect()}
    assert len(firsts) == len({k for k, _ in want})
