"""Typed values from listing text: money, posted instants, size attributes, kind, address parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_ZONE = "America/Sao_Paulo"
MONEY_TYPE = "decimal(12,2)"

# "R$", optional whitespace, digits grouped by thousands dots, optional comma and 1-2 decimals.
MONEY_PATTERN = r"(?U)^R\$\s*([0-9]{1,3}(?:\.[0-9]{3})*)(?:,([0-9]{1,2}))?$"

# Posted stamp "dd/mm às HH:MM" with any whitespace around "às".
POSTED_PARTS_PATTERN = r"(?U)^([0-9]{2})/([0-9]{2})\s*às\s*([0-9]{2}):([0-9]{2})$"

# Property-feature tokens carrying a size or count, matched on trimmed lower-case text.
AREA_PATTERN = r"^([0-9]+) ?m²$"
ROOMS_PATTERN = r"^([0-9]+) quartos?$"
BATHS_PATTERN = r"^([0-9]+) banheiros?$"
PARKING_PATTERN = r"^([0-9]+) vagas?$"

# Property kinds recognised in titles, in their canonical spelling.
KINDS = ("Casa", "Apartamento", "Kitnet", "Cobertura", "Sobrado")


def trim_space(text: Column) -> Column:
    """Trim Unicode whitespace (no-break space included) at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_money(text: Column) -> Column:
    """``R$ 2.500`` -> 2500.00, ``R$ 197,04`` -> 197.04; null for anything else (no rounding)."""
    t = trim_space(text)
    ok = t.rlike(MONEY_PATTERN)
    units = F.regexp_replace(F.regexp_extract(t, MONEY_PATTERN, 1), r"\.", "")
    cents = F.regexp_extract(t, MONEY_PATTERN, 2)
    number = F.when(cents == "", units).otherwise(F.concat(units, F.lit("."), cents))
    return F.when(ok, number.try_cast(MONEY_TYPE))


def local_wall_time(instant: Column, zone: str = SITE_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, as ``timestamp_ntz``; session zone irrelevant."""
    seconds = (F.unix_micros(instant.cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def posted_instant(stamp: Column, year_from: Column, zone: str = SITE_ZONE) -> Column:
    """Instant of a yearless ``dd/mm às HH:MM`` stamp, in the local year of ``year_from``.

    Null for null, N/A or an impossible date or time (31/02, 24:00, 99/99).
    """
    t = trim_space(stamp)
    ok = t.rlike(POSTED_PARTS_PATTERN)

    def part(i):
        return F.regexp_extract(t, POSTED_PARTS_PATTERN, i).try_cast("int")

    year = F.year(local_wall_time(year_from, zone))
    made = F.try_make_timestamp(year, part(2), part(1), part(3), part(4), F.lit(0), F.lit(zone))
    return F.when(ok, made)


def max_count(tokens: Column, pattern: str) -> Column:
    """Largest number captured by ``pattern`` among trimmed lower-case tokens; null when none."""
    cleaned = F.transform(tokens, lambda x: F.lower(trim_space(x)))
    hits = F.filter(cleaned, lambda x: x.rlike(pattern))
    values = F.transform(hits, lambda x: F.regexp_extract(x, pattern, 1).try_cast("int"))
    return F.array_max(values)


def property_attributes(tokens: Column) -> list[Column]:
    """``area_m2, rooms, baths, parking`` from property-feature tokens."""
    return [
        max_count(tokens, AREA_PATTERN).alias("area_m2"),
        max_count(tokens, ROOMS_PATTERN).alias("rooms"),
        max_count(tokens, BATHS_PATTERN).alias("baths"),
        max_count(tokens, PARKING_PATTERN).alias("parking"),
    ]


def listing_kind(title: Column) -> Column:
    """The kind word that occurs first in the title as a whole word (case ignored), canonical."""
    pattern = r"(?iU)\b(" + "|".join(k.lower() for k in KINDS) + r")\b"
    found = F.lower(F.regexp_substr(title, F.lit(pattern)))
    result = F.lit(None).cast("string")
    for kind in reversed(KINDS):
        result = F.when(found == kind.lower(), F.lit(kind)).otherwise(result)
    return result


def street(address: Column) -> Column:
    """First address line, trimmed."""
    return trim_space(F.get(address, 0))


def neighbourhood(address: Column) -> Column:
    """Text before the first comma of the second address line, trimmed; null with fewer lines."""
    return trim_space(F.substring_index(F.get(address, 1), ",", 1))


def na_to_null(text: Column) -> Column:
    """Trimmed text with the N/A sentinel removed."""
    t = trim_space(text)
    return F.when(t != "N/A", t)


def zone_offset_text(instant: Column, zone: str = SITE_ZONE) -> Column:
    """UTC offset of ``zone`` at ``instant`` as ``+hhmm`` / ``-hhmm`` (no colon)."""
    seconds = F.floor((F.unix_micros(F.from_utc_timestamp(instant, zone)) - F.unix_micros(instant)) / 1_000_000)
    minutes = F.abs(F.floor(seconds / 60)).cast("int")
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad(F.floor(minutes / 60).cast("string"), 2, "0")
    return F.concat(sign, hours, F.lpad((minutes % 60).cast("string"), 2, "0"))


def run_name(instant: Column, prefix: str = "imoveis_", zone: str = SITE_ZONE) -> Column:
    """Colon-free run name from an instant's local time, e.g. ``imoveis_2025-01-07T074128.913885-0300``."""
    wall = local_wall_time(instant, zone)
    return F.concat(F.lit(prefix), F.date_format(wall, "yyyy-MM-dd'T'HHmmss.SSSSSS"), zone_offset_text(instant, zone))
