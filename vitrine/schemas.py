"""Declared schemas for landed records, extracted listings and the bronze table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a landed listing record, in the order the extractor writes them.
RECORD_FIELDS = [
    "cod_anuncio",
    "titulo",
    "descricao",
    "precos",
    "endereco",
    "carac_imovel",
    "carac_cond",
    "data_anuncio",
]

# Files landed from 2025-04-11 on also carry the card link.
LINK_FIELD = "link"
CORRUPT_FIELD = "corrupt_record"

# Every record field is read as text: objects and lists keep their JSON text, so the sentinel
# string "N/A" and a real object can share one column, and no inference pass is needed.
RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RECORD_FIELDS]
    + [T.StructField(LINK_FIELD, T.StringType()), T.StructField(CORRUPT_FIELD, T.StringType())]
)

STRING_ARRAY = T.ArrayType(T.StringType())

FLATTENED_COLUMNS = [
    "aluguel",
    "condominio",
    "iptu",
    "array_carac_cond",
    "array_carac_imovel",
    "array_endereco",
]

BRONZE_COLUMNS = RECORD_FIELDS + FLATTENED_COLUMNS + ["ingestion_time"]
