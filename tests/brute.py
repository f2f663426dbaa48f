"""Plain-Python computations over the input tables, for comparing job results."""

import json

import pyarrow.parquet as pq


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_line(line):
    """The record of one landed line, or None when it is not one JSON object."""
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    """A record field as the text a declared string column holds (objects and lists as JSON)."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False)
    return str(value)


def price(rec, key):
    precos = rec.get("precos") if rec else None
    if isinstance(precos, dict):
        value = precos.get(key)
        return as_text(value)
    return None


def str_list(value):
    if isinstance(value, list):
        return [as_text(v) for v in value]
    return None


def json_equal(a, b):
    """Compare two texts as parsed JSON when both parse, else as text."""
    try:
        return json.loads(a) == json.loads(b)
    except (TypeError, ValueError):
        return a == b
