"""Alerts for card links whose detail page does not arrive in time.

Result pages and detail pages are streamed one after the other into a table that keeps, per crawl and
link, when the link was first shown and when its page was first fetched. Both are minima, so neither the
order of the input, nor how it is cut into batches, nor a repeated batch changes them. A link is judged
once both streams have passed its due time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.html import card_links_udf
from vitrine.operators.pages import CARD_LINK_CLASS
from vitrine.sources.tables import create_bucketed_table, current_rows, merge_into_bucketed, overwrite_table
from vitrine.streaming.bronze import set_table_property, table_property

STATE_SCHEMA = "crawl_id long, link string, shown_at timestamp, fetched_at timestamp"


@dataclass(frozen=True)
class PageWatch:
    """Folders of the two streamed tables, catalog tables for state and alerts, and where these keep their data.

    ``hours``: how long after its link was shown a page may take. ``buckets``: parts of the state table, by
    crawl; a batch rewrites only those of its crawls. ``max_files_per_trigger``: size of a batch.
    """

    index_pages: str
    detail_pages: str
    state_table: str
    alerts_table: str
    root: str
    hours: int = 6
    buckets: int = 64
    max_files_per_trigger: int | None = None


def _merged(target: DataFrame, source: DataFrame) -> DataFrame:
    first = [F.min(c).alias(c) for c in ("shown_at", "fetched_at")]
    return target.unionByName(source).groupBy("crawl_id", "link").agg(*first)


def _drain(spark: SparkSession, watch: PageWatch, table: str, times: Callable[[DataFrame], DataFrame], name: str) -> None:
    """Merge the new rows of one streamed table into the state and note the latest time seen there."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest = batch.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        if latest is None:
            return
        merge_into_bucketed(session, watch.state_table, f"{watch.root}/state", times(batch), "crawl_id", _merged)
        before = table_property(session, watch.state_table, f"vitrine.latest.{name}")
        set_table_property(session, watch.state_table, f"vitrine.latest.{name}", str(max(latest, int(before or latest))))

    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if watch.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", watch.max_files_per_trigger)
    writer = reader.parquet(table).writeStream.foreachBatch(apply).option("checkpointLocation", f"{watch.root}/checkpoint-{name}")
    writer.trigger(availableNow=True).start().awaitTermination()
    spark.catalog.refreshTable(watch.state_table)


def _links_shown(index_pages: DataFrame) -> DataFrame:
    links = index_pages.select("crawl_id", "fetched_at", F.explode(card_links_udf(F.col("html"), CARD_LINK_CLASS)).alias("link"))
    return links.groupBy("crawl_id", "link").agg(F.min("fetched_at").alias("shown_at")).withColumn("fetched_at", F.lit(None).cast("timestamp"))


def _pages_fetched(detail_pages: DataFrame) -> DataFrame:
    pages = detail_pages.groupBy("crawl_id", F.col("url").alias("link")).agg(F.min("fetched_at").alias("fetched_at"))
    return pages.withColumn("shown_at", F.lit(None).cast("timestamp"))


def late_pages(state: DataFrame, until: Column, hours: int) -> DataFrame:
    """``crawl_id, link, shown_at, due_at`` of links due before ``until`` whose page was not fetched by then."""
    due = F.col("shown_at") + F.make_dt_interval(hours=F.lit(hours))
    late = F.col("fetched_at").isNull() | (F.col("fetched_at") > F.col("due_at"))
    return state.withColumn("due_at", due).filter((F.col("due_at") < until) & late).select("crawl_id", "link", "shown_at", "due_at")


def alert_late_pages(spark: SparkSession, watch: PageWatch) -> DataFrame:
    """Read what is new in both streams, then write the alerts table and return it.

    A page counts as soon as it was fetched, whatever its status. One that comes after its due time leaves the
    alert; one that was fetched in time but delivered later takes it back.
    """
    if not spark.catalog.tableExists(watch.state_table):
        create_bucketed_table(spark.createDataFrame([], STATE_SCHEMA), watch.state_table, f"{watch.root}/state", "crawl_id", watch.buckets)
    _drain(spark, watch, watch.index_pages, _links_shown, "shown")
    _drain(spark, watch, watch.detail_pages, _pages_fetched, "fetched")
    latest = [table_property(spark, watch.state_table, f"vitrine.latest.{name}") for name in ("shown", "fetched")]
    until = F.timestamp_micros(F.lit(min(map(int, latest)) if all(latest) else None).cast("long"))
    return overwrite_table(late_pages(current_rows(spark, watch.state_table), until, watch.hours), watch.alerts_table, f"{watch.root}/alerts")
