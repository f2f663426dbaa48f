"""Listing field rules as Spark column expressions over span arrays and page text.

All rules run inside the JVM (higher-order array functions, regular expressions), so they stay in
whole-stage code generation and need no shuffle. The values are those the listing extractor
produces, oddities included:

* prices carry the last amount forward and never reset it;
* boilerplate is any span whose text is a *substring* of the dialog's close label;
* feature sections run from a heading's first occurrence to its second (or the end of the page);
* the posted date is the first ``dd/mm às HH:MM`` match, not validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"
SEPARATOR = "|"

# Labels of the price box, exactly as the site prints them.
PRICE_LABELS = ("Aluguel", "Condomínio", "IPTU")
AMOUNT_PREFIX = "R$"

# Label of the dialog close button; spans whose text is a substring of it are boilerplate.
DIALOG_CLOSE_LABEL = "Fechar janela de diálogo"

# Headings of the two feature sections.
PROPERTY_FEATURES_HEADING = "Características do imóvel"
BUILDING_FEATURES_HEADING = "Características do condomínio"

# Posted stamp: two-digit day/month, "às", two-digit hour:minute. (?U) makes \d, \s and \b
# Unicode-aware, so a no-break space counts as whitespace.
POSTED_DATE_PATTERN = r"(?U)\b\d{2}/\d{2}\s*às\s*\d{2}:\d{2}\b"

CARAC_OK = "ok"
CARAC_NA = "N/A"
CARAC_ABSENT = "absent"


def listing_id(link: Column) -> Column:
    """Text after the link's last hyphen; the whole link without one; empty after a final one."""
    return F.substring_index(link, "-", -1)


def title_description(title_spans: Column) -> tuple[Column, Column]:
    """First and second span of the title container, or N/A for both when there are fewer."""
    has_two = F.coalesce(F.size(title_spans) >= 2, F.lit(False))
    titulo = F.when(has_two, F.get(title_spans, 0)).otherwise(F.lit(NA))
    descricao = F.when(has_two, F.get(title_spans, 1)).otherwise(F.lit(NA))
    return titulo, descricao


def price_pairs(price_spans: Column, labels: tuple[str, ...] = PRICE_LABELS) -> Column:
    """Label-to-amount map built by scanning the price spans in order.

    A span equal to a label sets the current label; otherwise a span starting with ``R$`` sets
    the current amount. After every span the current label (if any) maps to the current amount.
    Null when the container is missing.
    """
    empty_map = F.create_map().cast("map<string,string>")
    null_str = F.lit(None).cast("string")
    init = F.struct(null_str.alias("label"), null_str.alias("amount"), empty_map.alias("m"))
    label_set = F.array(*[F.lit(x) for x in labels])

    def step(acc, span):
        is_label = F.array_contains(label_set, span)
        label = F.when(is_label, span).otherwise(acc["label"])
        amount = F.when(~is_label & span.startswith(AMOUNT_PREFIX), span).otherwise(acc["amount"])
        kept = F.map_filter(acc["m"], lambda k, v: k != label)
        updated = F.map_concat(kept, F.create_map(label, amount))
        m = F.when(label.isNull(), acc["m"]).otherwise(updated)
        return F.struct(label.alias("label"), amount.alias("amount"), m.alias("m"))

    return F.when(price_spans.isNotNull(), F.aggregate(price_spans, init, step)["m"])


def address_lines(location_spans: Column) -> Column:
    """Location spans minus the first and the last two; ``[]`` for three or fewer."""
    return F.slice(location_spans, 2, F.greatest(F.size(location_spans) - 3, F.lit(0)))


def page_text(spans: Column) -> Column:
    """Span texts that are not boilerplate, joined with ``|``; ``''`` when none."""
    kept = F.filter(spans, lambda s: ~F.contains(F.lit(DIALOG_CLOSE_LABEL), s))
    return F.coalesce(F.array_join(kept, SEPARATOR), F.lit(""))


def _section(text: Column, heading: str) -> Column:
    after = F.get(F.split(text, _regex_quote(heading), -1), 1)
    return F.array_sort(F.array_distinct(F.split(after, _regex_quote(SEPARATOR), -1)))


def _regex_quote(literal: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in literal)


def feature_sections(text: Column) -> tuple[Column, Column, Column]:
    """``(carac_imovel, carac_cond, carac_state)`` from the page text.

    Both headings present: each list holds the distinct tokens between the heading's first and
    second occurrence (or the end), sorted, state ``ok``. Either missing: lists null, state
    ``N/A``. Empty text: lists null, state ``absent`` (the keys are left out when landed).
    """
    has_both = F.contains(text, F.lit(PROPERTY_FEATURES_HEADING)) & F.contains(
        text, F.lit(BUILDING_FEATURES_HEADING)
    )
    state = (
        F.when(text == "", F.lit(CARAC_ABSENT))
        .when(has_both, F.lit(CARAC_OK))
        .otherwise(F.lit(CARAC_NA))
    )
    ok = state == CARAC_OK
    imovel = F.when(ok, _section(text, PROPERTY_FEATURES_HEADING))
    cond = F.when(ok, _section(text, BUILDING_FEATURES_HEADING))
    return imovel, cond, state


def posted_date(text: Column) -> Column:
    """First ``dd/mm às HH:MM`` stamp in the page text, as written; N/A when none."""
    return F.coalesce(F.regexp_substr(text, F.lit(POSTED_DATE_PATTERN)), F.lit(NA))


def fill_missing_text(precos: Column, endereco: Column, imovel: Column, cond: Column, state: Column):
    """Render typed field groups in landed text form.

    Failed groups become the string N/A; a map or list becomes its JSON text; the feature lists
    are N/A when their state is N/A and null (key omitted when written) when absent.
    """
    precos_t = F.coalesce(F.to_json(precos), F.lit(NA))
    endereco_t = F.coalesce(F.to_json(endereco), F.lit(NA))
    imovel_t = F.when(state == CARAC_OK, F.to_json(imovel)).when(state == CARAC_NA, F.lit(NA))
    cond_t = F.when(state == CARAC_OK, F.to_json(cond)).when(state == CARAC_NA, F.lit(NA))
    return precos_t, endereco_t, imovel_t, cond_t
