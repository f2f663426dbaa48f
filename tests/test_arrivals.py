"""Alerts for missing detail pages, over made-up pages and over the test tables."""

import datetime as dt

import pytest
from vitrine.plans import pages
from vitrine.session import new_run_dir, new_table_name
from vitrine.streaming.arrivals import PageWatch, alert_late_pages

START = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)


def html(*links):
    return "".join(f'<a class="adcard__link" href="{link}">x</a>' for link in links)


def watch(spark, **options):
    root = new_run_dir(spark, "test")
    return PageWatch(f"{root}/index", f"{root}/detail", new_table_name("arrivals"), new_table_name("late"), root, buckets=2, **options)


def put(spark, where, rows, schema):
    spark.createDataFrame([(r[0], r[1], START + r[2] * HOUR, *r[3:]) for r in rows], schema).coalesce(1).write.mode("append").parquet(where)


INDEX = "crawl_id long, page_no int, fetched_at timestamp, html string"
DETAIL = "crawl_id long, url string, fetched_at timestamp, html string"


def found(table):
    return sorted((r.crawl_id, r.link, (r.shown_at - START) / HOUR, (r.due_at - START) / HOUR) for r in table.collect())


def test_alerts_follow_the_streams(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    w = watch(spark)
    put(spark, w.index_pages, [(1, 1, 2, html("a", "b", "b")), (1, 2, 1, html("b", "c", "d")), (2, 1, 9, html("a", "open"))], INDEX)
    put(spark, w.detail_pages, [(1, "b", 7, None), (1, "c", 8, None), (1, "d", 0, None), (3, "x", 16, None)], DETAIL)
    first = [(1, "a", 2, 8), (1, "c", 1, 7)]
    assert found(alert_late_pages(spark, w)) == first
    assert found(alert_late_pages(spark, w)) == first  # nothing new
    # "a" was fetched in time and is delivered late; "c" came too late; crawl 2 is due once both streams have passed 15.
    put(spark, w.detail_pages, [(1, "a", 8, None), (1, "c", 30, None)], DETAIL)
    assert found(alert_late_pages(spark, w)) == [(1, "c", 1, 7)]
    put(spark, w.index_pages, [(4, 1, 20, None)], INDEX)
    assert found(alert_late_pages(spark, w)) == [(1, "c", 1, 7), (2, "a", 9, 15), (2, "open", 9, 15)]
