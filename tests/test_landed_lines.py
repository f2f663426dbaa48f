"""Lines that are not one complete JSON object, read from tables, files and streams."""

import os

from pyspark.sql import functions as F

from vitrine.functions.json import is_json_object
from vitrine.operators.components import connected_components
from vitrine.session import new_run_dir
from vitrine.sources.landing import infer_and_keep_schema, lines_top_level_fields, parse_landed_lines, read_landing, stream_landing

# Made up for the test: good lines first, then every kind of bad one.
GOOD = ['{"cod_anuncio": "1", "titulo": null}', ' {"cod_anuncio": "2", "precos": {"a": "}"}} ', '{"cod_anuncio": "3", "cod_anuncio": "3"}', "{}"]
BAD = [
    '{"cod_anuncio": "4"', '{"cod_anuncio": "5"} x', '{"cod_anuncio": "6"}{"cod_anuncio": "7"}', '{"cod_anuncio": "8"}, {"cod_anuncio": "9"}',
    '{"new": "10"}] text', '[{"new": "11"}, {"new": "12"}]', '[{"new": "1"}]', "", "  ", "null", '"text"', "7", '{"new": "13"}} x',
]


def test_only_complete_objects_are_records(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(GOOD + BAD)], "i int, line string")
    rows = {r.i: r for r in parse_landed_lines(lines).collect()}
    assert [rows[i].cod_anuncio for i in range(4)] == ["1", "2", "3", None] and rows[1].precos == '{"a":"}"}'
    assert all(rows[i].corrupt_record is None for i in range(4))
    for i, text in enumerate(BAD, len(GOOD)):
        assert rows[i].corrupt_record == text and rows[i].cod_anuncio is None
    assert {r.i for r in lines.filter(is_json_object(F.col("line"))).collect()} == set(range(4))
    assert {r.field_name for r in lines_top_level_fields(lines).collect()} == {"cod_anuncio", "titulo", "precos"}


def test_files_streams_and_kept_schema(spark):
    run = new_run_dir(spark, "landed-lines")
    root = f"{run}/land"
    os.makedirs(f"{root}/sub")
    with open(f"{root}/sub/one two.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join(GOOD + BAD) + "\n")
    scanned = read_landing(spark, root)
    assert scanned.count() == len(GOOD + BAD) and scanned.filter("corrupt_record is null").count() == len(GOOD)
    assert {r.file_name for r in scanned.select("file_name").distinct().collect()} == {"sub/one two.jsonl"}
    schema = infer_and_keep_schema(spark, root, f"{run}/schema")
    with open(f"{root}/later.jsonl", "w", encoding="utf-8") as f:
        f.write('{"cod_anuncio": "20", "brand_new": "x"}\n')
    assert infer_and_keep_schema(spark, root, f"{run}/schema") == schema
    stream = stream_landing(spark, root, schema)
    assert "brand_new" not in stream.columns and "precos" in stream.columns
    query = stream.writeStream.format("parquet").option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(f"{run}/out").count() == len(GOOD + BAD) + 1


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(500)] + [("x", "x"), ("b", None)], "p string, q string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {f"{i:04d}": "0000" for i in range(501)} | {"x": "x"}
