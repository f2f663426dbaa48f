"""Listing extraction from stored detail pages, and the stored-pages-to-records plan.

Each page's HTML is scanned once (one Python pass yielding all span lists); every
field is then a JVM expression over those lists, so the extraction adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import fields as X
from vitrine.functions.html import span_texts_udf
from vitrine.operators.pages import card_links, index_page_links, latest_per_key, until_empty_page

SPAN_COLUMNS = ["spans", "title_spans", "price_spans", "location_spans"]


def select_spans(pages: DataFrame, keep: list[str], html_col: str = "html", partitions: int | None = None) -> DataFrame:
    """``keep`` columns plus the four span lists of each page; the HTML is dropped.

    The scan costs CPU per page. ``partitions`` spreads pages stored in too few splits first.
    """
    pages = pages.select(*keep, html_col)
    scanned = (pages.repartition(partitions) if partitions else pages).select(*keep, span_texts_udf(F.col(html_col)).alias("_scan"))
    return scanned.select(*keep, *[F.col("_scan")[c].alias(c) for c in SPAN_COLUMNS])


def listing_fields(spans: DataFrame, keep: list[str], id_source: str = "url") -> DataFrame:
    """The typed listing record from span lists.

    Columns: ``keep``, ``cod_anuncio`` (from ``id_source``), ``titulo``, ``descricao``,
    ``precos`` (null = failed), ``endereco`` (null = failed), ``carac_imovel``, ``carac_cond``,
    ``carac_state`` (ok / N/A / absent), ``data_anuncio``.
    """
    titulo, descricao = X.title_description(F.col("title_spans"))
    with_text = spans.select(
        *keep,
        X.listing_id(F.col(id_source)).alias("cod_anuncio"),
        titulo.alias("titulo"),
        descricao.alias("descricao"),
        X.price_pairs(F.col("price_spans")).alias("precos"),
        X.address_lines(F.col("location_spans")).alias("endereco"),
        X.page_text(F.col("spans")).alias("_text"),
    )
    imovel, cond, state = X.feature_sections(F.col("_text"))
    return with_text.select(
        *keep,
        "cod_anuncio",
        "titulo",
        "descricao",
        "precos",
        "endereco",
        imovel.alias("carac_imovel"),
        cond.alias("carac_cond"),
        state.alias("carac_state"),
        X.posted_date(F.col("_text")).alias("data_anuncio"),
    )


def extract_listings(detail_pages: DataFrame) -> DataFrame:
    """One typed listing record per stored detail page row (repeats kept, status ignored)."""
    keep = ["crawl_id", "url", "fetched_at"]
    return listing_fields(select_spans(detail_pages, keep), keep)


def landed_text(records: DataFrame, keep: list[str]) -> DataFrame:
    """Records in landed text form: failed groups N/A, maps and lists as JSON text."""
    precos, endereco, imovel, cond = X.fill_missing_text(
        F.col("precos"), F.col("endereco"), F.col("carac_imovel"), F.col("carac_cond"), F.col("carac_state")
    )
    return records.select(
        *keep,
        "cod_anuncio",
        "titulo",
        "descricao",
        precos.alias("precos"),
        endereco.alias("endereco"),
        imovel.alias("carac_imovel"),
        cond.alias("carac_cond"),
        "data_anuncio",
    )


def kept_crawl_pages(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of ``pages`` that belong to crawls whose pages were kept (a semi-join)."""
    kept = crawls.filter(F.col("pages_kept")).select("crawl_id")
    return pages.join(kept, "crawl_id", "left_semi")


def kept_links(crawls: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Card links of the pages each kept crawl paginates through, in page order, repeats kept."""
    pages = index_page_links(kept_crawl_pages(crawls, index_pages))
    kept_pages = until_empty_page(pages)
    return card_links(kept_pages)


def pages_to_records(crawls: DataFrame, index_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """One typed record per kept card link, its fields from the link's chosen detail page.

    Plan: a crawl's occurrences of one link are gathered per ``(crawl_id, link)`` (at most page
    cap x cards per page of them), which is the same layout the detail pages already have after
    their per-``(crawl_id, url)`` dedup, so the join moves no page twice. Each chosen page is then
    scanned once, however often its link repeats, and the occurrences are unfolded row-locally.
    A link without a stored page, or whose page has null HTML, gets the empty-page record.
    ``found`` tells whether a page was stored.
    """
    links = kept_links(crawls, index_pages)
    occurrences = links.groupBy("crawl_id", "link").agg(F.collect_list(F.struct("page_no", "pos")).alias("_at"))
    # The join from kept links already limits detail pages to kept crawls, so the pages are
    # deduplicated without a separate crawl filter: their one shuffle is by (crawl_id, url).
    detail = latest_per_key(detail_pages.select("crawl_id", "url", "fetched_at", "status", "html"), ["crawl_id", "url"]).select(
        "crawl_id", F.col("url").alias("link"), "status", "html", F.lit(True).alias("found")
    )
    joined = occurrences.join(detail, ["crawl_id", "link"], "left").withColumn("has_html", F.col("html").isNotNull())
    keep = ["crawl_id", "link", "_at", "found", "status", "has_html"]
    scanned = select_spans(joined, keep)
    unfolded = scanned.select(
        "crawl_id",
        F.explode("_at").alias("_o"),
        "link",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "status",
        "has_html",
        *SPAN_COLUMNS,
    ).select("crawl_id", F.col("_o.page_no").alias("page_no"), F.col("_o.pos").alias("pos"), "link", "found", "status", "has_html", *SPAN_COLUMNS)
    out_keep = ["crawl_id", "page_no", "pos", "link", "found", "status", "has_html"]
    return listing_fields(unfolded, out_keep, id_source="link")
