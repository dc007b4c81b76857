"""Message payload expressions: lineage names, JSON bars, CSV lines.

Payloads are parsed with ``from_json`` against fixed schemas so the work stays
in the JVM.  The parser would rewrite numbers (``1.50`` as ``1.5``), so numbers are
put in quotes first and arrive as they were written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.schemas import TEXT_BAR_COLUMNS

# Lineage prefixes of landed objects: end-of-day bars and intraday documents.
HISTORICAL_PREFIX = "historical-data"
INTRADAY_PREFIX = "stock-data"

# Field names of one entry of an intraday document's 60-minute series.
INTRADAY_SERIES_FIELD = "Time Series (60min)"
INTRADAY_ENTRY_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]

FLAT_BAR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_BAR_COLUMNS])
INTRADAY_ENTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INTRADAY_ENTRY_FIELDS])
INTRADAY_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(INTRADAY_SERIES_FIELD, T.MapType(T.StringType(), T.StringType()))]
)
DOCUMENT_STATUS_SCHEMA = T.StructType(
    [
        T.StructField(INTRADAY_SERIES_FIELD, T.MapType(T.StringType(), T.StringType())),
        T.StructField("Note", T.StringType()),
        T.StructField("Error Message", T.StringType()),
        T.StructField("Information", T.StringType()),
    ]
)


def lineage_name(prefix: str, topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """``<prefix>-<topic>-<partition>-<offset>.parquet``: the landed object of a message."""
    return F.format_string(f"{prefix}-%s-%d-%d.parquet", F.col(topic), F.col(partition), F.col(offset))


def json_keys(value: Column) -> Column:
    """Keys of a JSON object, or NULL when the text is not one JSON object and nothing else.

    Spark's parser stops at the end of the first value, so the text is read once more as the first
    of two array elements: text after the object, or single quotes, then break the array.
    """
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.when(F.size(pair) == 2, F.json_object_keys(value))


def is_json_object(value: Column) -> Column:
    return json_keys(value).isNotNull()


# From the end of the last match: strings and marks without a number, then a number.
_NEXT_NUMBER = r'''\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def quote_numbers(value: Column) -> Column:
    """JSON text with every number as a string of the same characters; strings stay."""
    return F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"')


def parse_flat_bar(value: Column) -> Column:
    """The six bar fields of an end-of-day message, as text."""
    plain, exact = (F.from_json(v, FLAT_BAR_SCHEMA) for v in (value, quote_numbers(value)))
    # Objects and arrays keep their numbers without quotes.
    fields = [F.when(plain[c].rlike(r"^[\[{]"), plain[c]).otherwise(exact[c]).alias(c) for c in TEXT_BAR_COLUMNS]
    return F.struct(*fields)


def parse_intraday_series(value: Column) -> Column:
    """The 60-minute series of an intraday document as a map of entries.

    Each entry is parsed by itself, so a bad one leaves the others whole.  Of entries with one name the last counts.
    """
    series = F.from_json(quote_numbers(value), INTRADAY_DOCUMENT_SCHEMA).getField(INTRADAY_SERIES_FIELD)
    names, entries = F.map_keys(series), F.map_entries(series)
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    single = F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)
    return F.transform_values(F.map_from_entries(single), lambda _, entry: F.from_json(entry, INTRADAY_ENTRY_SCHEMA))


def bar_to_json(timestamp: Column, measures: dict[str, Column]) -> Column:
    """An end-of-day message value: a JSON object of six string fields."""
    return F.to_json(F.struct(timestamp.alias("timestamp"), *[c.alias(n) for n, c in measures.items()]))


def csv_fields_plain(line: Column) -> Column:
    """Split a CSV line on every comma (quotes have no meaning); trailing CR removed."""
    return F.split(F.regexp_replace(line, "\r$", ""), ",", -1)


# A comma followed by an even number of double quotes lies outside quotes.
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields_quoted(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes and drop the quotes."""
    parts = F.split(F.regexp_replace(line, "\r$", ""), _COMMA_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda p: F.regexp_replace(p, '"', ""))


def symbol_from_file_name(file_name: Column, token: int = 1) -> Column:
    """The ``token``-th part (1-based) of a file name split on ``_``, ``.csv`` removed."""
    if token < 1:
        raise ValueError("token counts from 1")
    stem = F.regexp_replace(file_name, r"\.csv$", "")
    return F.get(F.split(stem, "_", -1), token - 1)
