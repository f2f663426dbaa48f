"""The one-pass HTML scan: spans, containers and card links on malformed markup."""

from vitrine.functions.html import scan_card_links, scan_spans
from vitrine.operators.listings import extract_listings

# Made-up listing page in the shape the site serves.
DETAIL = """
<span>05/08 às 14:30</span>
<div id="description-title"><span>Casa</span><span>Sala &amp; varanda</span></div>
<div id="price-box-container"><span>Aluguel</span><span>R$ 2.500</span>
  <span>Condomínio</span><span>R$ 480</span><span>IPTU</span><span>R$ 95</span></div>
<div id="location"><span>Local</span><span>Rua Um</span><span>Centro</span>
  <span>Mapa</span><span>Rotas</span></div>
<span>Características do imóvel</span><span>Varanda</span>
<span>Fechar janela de diálogo</span>
<span>Características do condomínio</span><span>Piscina</span>
"""


def test_detail_page_containers():
    spans, (title, price, location) = scan_spans(DETAIL)
    assert title == ["Casa", "Sala & varanda"]
    assert price == ["Aluguel", "R$ 2.500", "Condomínio", "R$ 480", "IPTU", "R$ 95"]
    assert location == ["Local", "Rua Um", "Centro", "Mapa", "Rotas"]
    assert spans[0] == "05/08 às 14:30"
    assert spans[-1] == "Piscina"
    assert len(spans) == 1 + 2 + 6 + 5 + 5


def test_null_and_missing_containers():
    assert scan_spans(None) == ([], [None, None, None])
    spans, containers = scan_spans("<p>no spans<div id='location'><b>x</b></div>")
    assert spans == []
    assert containers == [None, None, []]


def test_nested_spans_listed_after_parent_with_descendant_text():
    spans, _ = scan_spans("<span>a<span>b</span>c</span><span>d</span>")
    assert spans == ["abc", "b", "d"]


def test_unclosed_elements_and_stray_end_tags():
    html = "<div id='description-title'><p><span>one</span><p><span>two</div></span><span>three</span></em>"
    spans, (title, _, _) = scan_spans(html)
    assert spans == ["one", "two", "three"]
    # "two" is closed by the div's end tag; "three" is outside the container.
    assert title == ["one", "two"]


def test_script_content_is_text_not_markup():
    html = '<script>var t = "<span>Fechar</span>"; if (a < b) {}</script><span>x</span>'
    spans, _ = scan_spans(html)
    assert spans == ["x"]


def test_entities_decoded_untrimmed_case_insensitive():
    spans, _ = scan_spans("<SPAN> R$&nbsp;1 &amp; 2 </SPAN><span></span>")
    assert spans == [" R$ 1 & 2 ", ""]


def test_first_container_only():
    spans, (title, _, _) = scan_spans("<div id='description-title'><span>a</span></div><div id='description-title'><span>b</span></div>")
    assert title == ["a"]


def test_card_links():
    html = """
    <a class="card adcard__link" href="https://ads.example/casa-101">one</a>
    <a class="wide adcard__link" href="/apto-102?x=1&amp;y=2">two</a>
    <a class="adcard__link">no href</a>
    <a class="adcard__link" href>empty</a>
    <a href="/help">no class</a>
    <a class="adcard__link-x" href="/not">other token</a>
    <script>document.write('<a class="adcard__link" href="/in-script">')</script>
    <A CLASS="adcard__link" HREF="/upper-103">upper</A>
    """
    assert scan_card_links(html) == ["https://ads.example/casa-101", "/apto-102?x=1&y=2", "", "/upper-103"]
    assert scan_card_links(None) == []


def _scans_few_pages_at_a_time(df):
    # An Arrow batch holds up to 10,000 rows, here whole pages.
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_detail_pages_are_scanned_few_at_a_time(spark):
    rows = [(1, "https://example.org/casa-7", None, html) for html in (DETAIL, None)]
    records = extract_listings(spark.createDataFrame(rows, "crawl_id long, url string, fetched_at timestamp, html string"))
    assert _scans_few_pages_at_a_time(records)
    assert sorted(r.titulo for r in records.collect()) == ["Casa", "N/A"]
