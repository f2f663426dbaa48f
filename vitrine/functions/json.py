"""Flattening of landed record text: price strings, typed lists, line validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of the price object and the bronze columns they fill.
PRICE_KEYS = (("Aluguel", "aluguel"), ("Condomínio", "condominio"), ("IPTU", "iptu"))

# List fields of a record and the typed array column each becomes.
LIST_FIELDS = (("carac_cond", "array_carac_cond"), ("carac_imovel", "array_carac_imovel"), ("endereco", "array_endereco"))

_PRICE_STRUCT = "struct<" + ",".join(f"`{key}`:string" for key, _ in PRICE_KEYS) + ">"


def price_strings(precos: Column) -> list[Column]:
    """``aluguel, condominio, iptu``: the values at the price object's keys, parsed once.

    Null when the text is not a JSON object (``N/A``, missing), the key is absent or its value is
    JSON null. Values are unescaped and untrimmed.
    """
    parsed = F.from_json(precos, _PRICE_STRUCT)
    return [parsed[key].alias(col) for key, col in PRICE_KEYS]


def string_list(text: Column) -> Column:
    """The JSON array in ``text`` as ``array<string>``; null for N/A, non-arrays and null."""
    return F.from_json(text, "array<string>")


def typed_lists(record_text_cols: dict[str, Column] | None = None) -> list[Column]:
    """``array_carac_cond, array_carac_imovel, array_endereco`` from the record's list fields."""
    cols = record_text_cols or {}
    return [string_list(cols.get(field, F.col(field))).alias(out) for field, out in LIST_FIELDS]


# A parser stops after the first complete value. The line is therefore parsed as the first of two
# array elements; the second holds a digest of the line, which the line itself cannot contain.
_END = "_line_end"


def line_elements(line: Column, fields: str = "") -> Column:
    """Parse a line with the text ``fields`` (DDL) for :func:`complete_object`."""
    framed = F.concat(F.lit("["), line, F.lit(f',{{"{_END}":"'), F.md5(line.cast("binary")), F.lit('"}]'))
    return F.from_json(framed, f"array<struct<{fields + ',' if fields else ''}`{_END}`:string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def complete_object(elements: Column, line: Column) -> Column:
    """True when the parsed line is one complete JSON object and nothing else but white space."""
    end = F.get(elements, F.lit(1))[_END] == F.md5(line.cast("binary"))
    whole = (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & end & F.ltrim(line).startswith("{")
    return F.coalesce(whole, F.lit(False))


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object (surrounding whitespace allowed)."""
    return complete_object(line_elements(line), line)


def has_string_key(line: Column, key: str = "cod_anuncio") -> Column:
    """True when the JSON object in ``line`` holds a string (possibly empty) at ``key``."""
    value = F.from_json(line, f"struct<`{key}`:variant>")[key]
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def normalized_json(text: Column, kind: str) -> Column:
    """Text of a JSON value with spacing, escaping and (for objects) key order made canonical.

    ``kind`` is ``object`` or ``list``; text that does not parse as that kind is kept as is, so
    ``N/A`` compares equal only to ``N/A``.
    """
    if kind == "object":
        parsed = F.to_json(F.array_sort(F.map_entries(F.from_json(text, "map<string,string>"))))
    else:
        parsed = F.to_json(F.from_json(text, "array<string>"))
    return F.coalesce(parsed, text)
