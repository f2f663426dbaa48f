"""Jobs over stored result pages and detail pages: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import fields as X
from vitrine.operators import listings as L
from vitrine.operators import pages as P
from vitrine.operators import quality as Q
from vitrine.session import new_run_dir, new_table_name
from vitrine.sources.tables import buckets_for, input_bytes, read_table
from vitrine.streaming.arrivals import PageWatch, alert_late_pages


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs of result pages 1..cap of every saved search."""
    return P.page_urls(read_table(spark, data_dir, "searches"))


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.select_spans(read_table(spark, data_dir, "detail_pages"), ["crawl_id", "url", "fetched_at"])


def html_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span texts of every stored detail page, page-wide and per listing container."""
    return _spans(spark, data_dir)


def title_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and description of every stored detail page."""
    titulo, descricao = X.title_description(F.col("title_spans"))
    return _spans(spark, data_dir).select("crawl_id", "url", "fetched_at", titulo.alias("titulo"), descricao.alias("descricao"))


def price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price label-to-amount map of every stored detail page."""
    return _spans(spark, data_dir).select("crawl_id", "url", "fetched_at", X.price_pairs(F.col("price_spans")).alias("precos"))


def address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address lines of every stored detail page."""
    return _spans(spark, data_dir).select("crawl_id", "url", "fetched_at", X.address_lines(F.col("location_spans")).alias("endereco"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boilerplate-free span text of every stored detail page, joined with ``|``."""
    return _spans(spark, data_dir).select("crawl_id", "url", "fetched_at", X.page_text(F.col("spans")).alias("page_text"))


def feature_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property and building feature tokens of every stored detail page."""
    text = _spans(spark, data_dir).select("crawl_id", "url", "fetched_at", X.page_text(F.col("spans")).alias("_t"))
    imovel, cond, state = X.feature_sections(F.col("_t"))
    return text.select("crawl_id", "url", "fetched_at", imovel.alias("carac_imovel"), cond.alias("carac_cond"), state.alias("carac_state"))


def posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted stamp of every stored detail page (N/A when none)."""
    text = _spans(spark, data_dir).select("crawl_id", "url", "fetched_at", X.page_text(F.col("spans")).alias("_t"))
    return text.select("crawl_id", "url", "fetched_at", X.posted_date(F.col("_t")).alias("data_anuncio"))


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing record of every stored detail page."""
    return L.extract_listings(read_table(spark, data_dir, "detail_pages"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records of every stored detail page in landed text form."""
    return L.landed_text(L.extract_listings(read_table(spark, data_dir, "detail_pages")), ["crawl_id", "url"])


def field_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, extracted records whose field groups failed."""
    return Q.field_failure_rates(L.extract_listings(read_table(spark, data_dir, "detail_pages")))


def _page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.index_page_links(read_table(spark, data_dir, "index_pages"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card links of every stored result page, in page order."""
    return P.card_links(_page_links(spark, data_dir))


def links_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card links per stored result page, zero included."""
    return _page_links(spark, data_dir).select("crawl_id", "page_no", "n_links")


def until_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, the result pages before the first empty one."""
    return P.until_empty_page(_page_links(spark, data_dir)).select("crawl_id", "page_no", "n_links")


def listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing id of every card link."""
    return P.links_with_ids(P.card_links(_page_links(spark, data_dir)))


def _kept(spark: SparkSession, data_dir: str):
    crawls = read_table(spark, data_dir, "crawls")
    index_pages = read_table(spark, data_dir, "index_pages")
    detail_pages = read_table(spark, data_dir, "detail_pages")
    return crawls, index_pages, detail_pages


def pages_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the kept card links of every crawl with kept pages (with match flags)."""
    return L.pages_to_records(*_kept(spark, data_dir))


def missing_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept card links whose detail page was never stored in their crawl."""
    crawls, index_pages, detail_pages = _kept(spark, data_dir)
    return Q.missing_detail_pages(L.kept_links(crawls, index_pages), detail_pages)


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report per crawl with kept pages."""
    crawls, index_pages, detail_pages = _kept(spark, data_dir)
    kept_crawls = crawls.filter(F.col("pages_kept"))
    kept_pages = P.until_empty_page(P.index_page_links(L.kept_crawl_pages(crawls, index_pages)))
    records = L.pages_to_records(crawls, index_pages, detail_pages)
    return Q.crawl_summary(kept_crawls, L.kept_crawl_pages(crawls, index_pages), kept_pages, records)


def search_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search, pagination depth of its crawls and how often they hit the cap."""
    crawls, index_pages, _ = _kept(spark, data_dir)
    kept_crawls = crawls.filter(F.col("pages_kept"))
    kept_pages = P.until_empty_page(P.index_page_links(L.kept_crawl_pages(crawls, index_pages)))
    return Q.search_depth(kept_crawls, kept_pages)


# DuckDB statement of page_urls over a view named ``searches``.
PAGE_URLS_SQL = """
SELECT s.search_id,
       CAST(g.page_no AS INTEGER) AS page_no,
       s.base_url || '&o=' || CAST(g.page_no AS VARCHAR) AS url
FROM searches AS s,
     LATERAL (SELECT generate_series AS page_no FROM generate_series(1, s.max_pages)) AS g
"""


def late_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card links whose detail page had not been fetched six hours after a result page showed them."""
    root = new_run_dir(spark, "late_detail_pages")
    # Patterns let a table be streamed that is stored as a single file.
    watch = PageWatch(
        index_pages=f"{data_dir}/index_pages.parquet*",
        detail_pages=f"{data_dir}/detail_pages.parquet*",
        state_table=new_table_name("page_arrivals"),
        alerts_table=new_table_name("late_pages"),
        root=root,
        buckets=buckets_for(input_bytes(read_table(spark, data_dir, "index_pages"))),
    )
    return alert_late_pages(spark, watch)
