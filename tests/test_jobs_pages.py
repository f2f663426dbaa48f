"""Jobs over stored pages, compared with a plain-Python walk of the same tables."""

import pytest

from tests.brute import table_rows
from vitrine.functions.html import scan_card_links
from vitrine.plans import pages


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def latest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        rank = (r["fetched_at"], r["html"] is not None, r["html"] or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def walk(data_dir):
    """Per kept crawl: kept pages with their links, as a crawler paging until an empty page."""
    crawls = {c["crawl_id"]: c for c in table_rows(data_dir, "crawls")}
    chosen = latest(table_rows(data_dir, "index_pages"), lambda r: (r["crawl_id"], r["page_no"]))
    kept = {}
    for crawl_id, c in crawls.items():
        if not c["pages_kept"]:
            continue
        pages_kept = []
        for page_no in range(1, 101):
            row = chosen.get((crawl_id, page_no))
            links = scan_card_links(row["html"]) if row else []
            if not links:
                break
            pages_kept.append((page_no, links))
        kept[crawl_id] = pages_kept
    return crawls, chosen, kept


def test_until_empty_page_and_links(spark, data_dir):
    _, chosen, kept = walk(data_dir)
    want = {(c, p, len(links)) for c, ps in kept.items() for p, links in ps}
    got = {tuple(r) for r in pages.until_empty_page(spark, data_dir).collect()}
    # until_empty_page covers every crawl with stored pages; kept crawls must agree exactly.
    assert {g for g in got if g[0] in kept} == want
    per_page = {(c, p): len(scan_card_links(r["html"])) for (c, p), r in chosen.items()}
    assert {(r.crawl_id, r.page_no): r.n_links for r in pages.links_per_page(spark, data_dir).collect()} == per_page


def test_crawl_summary_and_missing_pages(spark, data_dir):
    crawls, _, kept = walk(data_dir)
    details = table_rows(data_dir, "detail_pages")
    chosen_detail = latest(details, lambda r: (r["crawl_id"], r["url"]))
    stored_pages = {}
    for r in table_rows(data_dir, "index_pages"):
        stored_pages.setdefault(r["crawl_id"], set()).add(r["page_no"])
    want, missing = {}, set()
    for crawl_id, ps in kept.items():
        links = [(p, i, link) for p, ls in ps for i, link in enumerate(ls)]
        found = [chosen_detail.get((crawl_id, link)) for _, _, link in links]
        for (p, i, link), f in zip(links, found):
            if f is None:
                missing.add((crawl_id, p, i, link))
        hits = [f for f in found if f is not None]
        want[crawl_id] = (
            crawls[crawl_id]["search_id"],
            len(stored_pages.get(crawl_id, ())),
            len(ps),
            len(links),
            len(hits),
            len(links) - len(hits),
            sum(1 for f in hits if f["status"] == 404),
            sum(1 for f in hits if f["html"] is None),
        )
    got = {r.crawl_id: tuple(r)[1:] for r in pages.crawl_summary(spark, data_dir).collect()}
    assert got == want
    assert {tuple(r) for r in pages.missing_detail_pages(spark, data_dir).collect()} == missing
