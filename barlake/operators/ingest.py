"""Landing messages as text bars, and the other message-table operators.

All operators take a message DataFrame ``(key, value, topic, partition,
offset, published_at)`` and work the same on a batch read of a topic and on
a streaming one.  A message's identity is (topic, partition, offset);
repeated deliveries of it are one message.  Bad messages are not fatal: each
landing operator also returns a rejects DataFrame with the message identity
and a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.messages import (
    DOCUMENT_STATUS_SCHEMA,
    HISTORICAL_PREFIX,
    INTRADAY_ENTRY_FIELDS,
    INTRADAY_PREFIX,
    INTRADAY_SERIES_FIELD,
    bar_to_json,
    csv_fields_plain,
    is_json_object,
    json_keys,
    lineage_name,
    parse_flat_bar,
    parse_intraday_series,
    symbol_from_file_name,
)
from barlake.schemas import FILM_SCHEMA, FILM_TEXT_FIELDS_AFTER_RATINGS, FILM_TEXT_FIELDS_BEFORE_RATINGS, MEASURES, TEXT_BAR_COLUMNS

MESSAGE_IDENTITY = ["topic", "partition", "offset"]
LANDED_COLUMNS = ["symbol", *TEXT_BAR_COLUMNS, "object_name", "published_at"]


@dataclass
class Landing:
    """Landed text bars and the messages (or entries) that could not land."""

    landed: DataFrame
    rejects: DataFrame


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity (copies of a delivery are identical rows)."""
    return messages.dropDuplicates(MESSAGE_IDENTITY)


def _published(col: str = "published_at") -> Column:
    return F.col(col).cast("timestamp")


def land_flat_messages(messages: DataFrame, prefix: str = HISTORICAL_PREFIX, dedupe: bool = True) -> Landing:
    """One text bar per good end-of-day message.

    Good: the value is a JSON object holding all six fields, none JSON null.
    The fields are kept as text, unchanged; a JSON number keeps its JSON text.
    """
    msgs = distinct_messages(messages) if dedupe else messages
    parsed = msgs.select(
        "key", "value", *MESSAGE_IDENTITY, "published_at",
        is_json_object(F.col("value")).alias("_object"),
        parse_flat_bar(F.col("value")).alias("_bar"),
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"_bar.{c}").isNull(), F.lit(c)) for c in TEXT_BAR_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.col("_object"), F.lit("not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing or null field: "), F.array_join(missing, ",")))
    )
    tagged = parsed.withColumn("_reason", reason)
    landed = tagged.filter(F.col("_reason").isNull()).select(
        F.col("key").alias("symbol"),
        *[F.col(f"_bar.{c}").alias(c) for c in TEXT_BAR_COLUMNS],
        lineage_name(prefix).alias("object_name"),
        _published().alias("published_at"),
    )
    rejects = tagged.filter(F.col("_reason").isNotNull()).select(
        *MESSAGE_IDENTITY, "key", F.col("_reason").alias("reason")
    )
    return Landing(landed, rejects)


def land_intraday_messages(messages: DataFrame, prefix: str = INTRADAY_PREFIX, dedupe: bool = True) -> Landing:
    """One text bar per complete entry of each document's 60-minute series.

    Documents without that series (notes, errors, other intervals) and
    unparsable documents land nothing and are rejected with a reason, as are
    entries lacking a field or holding JSON null.
    """
    msgs = distinct_messages(messages) if dedupe else messages
    parsed = msgs.select(
        "key", "value", *MESSAGE_IDENTITY, "published_at",
        is_json_object(F.col("value")).alias("_object"),
        parse_intraday_series(F.col("value")).alias("_series"),
    )
    doc_reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.col("_object"), F.lit("not a JSON object"))
        .when(F.col("_series").isNull(), F.lit(f"no {INTRADAY_SERIES_FIELD} object"))
    )
    docs = parsed.withColumn("_reason", doc_reason)
    entries = docs.filter(F.col("_reason").isNull()).select(
        "key", *MESSAGE_IDENTITY, "published_at", F.explode("_series").alias("_ts", "_entry")
    )
    complete = F.lit(True)
    for field in INTRADAY_ENTRY_FIELDS:
        complete = complete & F.col("_entry").getField(field).isNotNull()
    entries = entries.withColumn("_complete", complete)
    landed = entries.filter(F.col("_complete")).select(
        F.col("key").alias("symbol"),
        F.col("_ts").alias("timestamp"),
        *[F.col("_entry").getField(f).alias(m) for f, m in zip(INTRADAY_ENTRY_FIELDS, MEASURES)],
        lineage_name(prefix).alias("object_name"),
        _published().alias("published_at"),
    )
    doc_rejects = docs.filter(F.col("_reason").isNotNull()).select(
        *MESSAGE_IDENTITY, "key", F.lit(None).cast("string").alias("entry"), F.col("_reason").alias("reason")
    )
    entry_rejects = entries.filter(~F.col("_complete")).select(
        *MESSAGE_IDENTITY, "key", F.col("_ts").alias("entry"), F.lit("incomplete entry").alias("reason")
    )
    return Landing(landed, doc_rejects.unionByName(entry_rejects))


@dataclass
class Replay:
    messages: DataFrame  # key, value, file_name, line_no
    rejects: DataFrame  # file_name, line_no, reason


def replay_csv_lines(lines: DataFrame, token: int = 1) -> Replay:
    """CSV history lines to end-of-day messages keyed by the symbol in the file name.

    Line 1 of each file (the header) is skipped.  Lines split on every comma;
    fewer than six fields are rejected; fields after the sixth are ignored.
    """
    body = lines.filter(F.col("line_no") != 1).select(
        "file_name", "line_no", csv_fields_plain(F.col("line")).alias("_fields")
    )
    short = F.size("_fields") < 6
    messages = body.filter(~short).select(
        symbol_from_file_name(F.col("file_name"), token).alias("key"),
        bar_to_json(
            F.col("_fields")[0], {m: F.col("_fields")[i + 1] for i, m in enumerate(MEASURES)}
        ).alias("value"),
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
    )
    rejects = body.filter(short).select(
        "file_name", "line_no", F.format_string("short line: %d fields", F.size("_fields")).alias("reason")
    )
    return Replay(messages, rejects)


def replay_as_messages(replayed: DataFrame, topic: str = "eod-bars") -> DataFrame:
    """Replayed lines as messages of one topic partition, with unique offsets.

    Offsets depend on how the rows are read, so write the messages before using them twice.
    """
    return replayed.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("published_at"),
    )


def message_redeliveries(flat: DataFrame, intraday: DataFrame) -> DataFrame:
    """Object names delivered two or more times, with the number of deliveries."""
    names = flat.select(lineage_name(HISTORICAL_PREFIX).alias("object_name")).unionByName(
        intraday.select(lineage_name(INTRADAY_PREFIX).alias("object_name"))
    )
    return (
        names.groupBy("object_name")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") >= 2)
    )


def intraday_document_status(messages: DataFrame) -> DataFrame:
    """Classify each intraday document and count the entries of its 60-minute series."""
    msgs = distinct_messages(messages)
    doc = F.from_json(F.col("value"), DOCUMENT_STATUS_SCHEMA)
    keys = json_keys(F.col("value"))
    series = doc.getField(INTRADAY_SERIES_FIELD)

    def has(field: str) -> Column:
        return F.array_contains(keys, field)

    status = (
        F.when(keys.isNull(), F.lit("unparsable"))
        .when(series.isNotNull(), F.lit("bars"))
        .when(has("Note"), F.lit("note"))
        .when(has("Error Message"), F.lit("error"))
        .when(has("Information"), F.lit("information"))
        .otherwise(F.lit("other"))
    )
    return msgs.select(
        F.col("key").alias("symbol"),
        "partition",
        "offset",
        status.alias("status"),
        F.when(status == "bars", F.size(series)).otherwise(F.lit(0)).cast("int").alias("entries"),
    )


FILM_COLUMNS = [f.lower() for f in FILM_TEXT_FIELDS_BEFORE_RATINGS] + ["ratings"] + [
    f.lower() for f in FILM_TEXT_FIELDS_AFTER_RATINGS
]


def film_records(messages: DataFrame) -> Landing:
    """Typed nested film records, one per distinct message whose value is a JSON object."""
    msgs = distinct_messages(messages)
    parsed = msgs.select("key", "value", "offset", *[c for c in ["topic", "partition"]],
                         is_json_object(F.col("value")).alias("_object"),
                         F.from_json(F.col("value"), FILM_SCHEMA).alias("_film"))
    fields = [*FILM_TEXT_FIELDS_BEFORE_RATINGS, "Ratings", *FILM_TEXT_FIELDS_AFTER_RATINGS]
    records = parsed.filter(F.col("_object")).select(
        "key", *[F.col("_film").getField(f).alias(f.lower()) for f in fields], F.col("offset").cast("long")
    )
    rejects = parsed.filter(~F.col("_object") | F.col("value").isNull()).select(
        "topic", "partition", "offset", "key",
        F.when(F.col("value").isNull(), F.lit("null value")).otherwise(F.lit("not a JSON object")).alias("reason"),
    )
    return Landing(records, rejects)


def film_ratings(records: DataFrame) -> DataFrame:
    """One row per rating of each found film; films without ratings give one NULL row."""
    found = records.filter(F.col("response").isNull() | (F.col("response") != "False"))
    return found.select(
        "offset", "title", F.posexplode_outer("ratings").alias("_pos", "_rating")
    ).select(
        "offset",
        "title",
        F.when(F.col("_rating").isNotNull(), F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_rating.Source").alias("source"),
        F.col("_rating.Value").alias("value"),
    )


def publish_bars(bars: DataFrame, topic: str = "eod-bars") -> DataFrame:
    """Clean bars as end-of-day messages: (topic, key = symbol, value = JSON of six strings).

    Measures are written as text that reads back as the same double; NULL
    becomes JSON null and NaN the text NaN.
    """
    fields = [F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp")] + [
        F.col(m).cast("string").alias(m) for m in MEASURES
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return bars.select(F.lit(topic).alias("topic"), F.col("symbol").alias("key"), value.alias("value"))


def message_payloads(*tables: DataFrame) -> DataFrame:
    """Distinct messages with a value, as (topic, partition, offset, payload)."""
    union = None
    for t in tables:
        part = t.select(*MESSAGE_IDENTITY, F.col("value").alias("payload"))
        union = part if union is None else union.unionByName(part)
    return union.dropDuplicates(MESSAGE_IDENTITY).filter(F.col("payload").isNotNull())


def history_lines_as_landed(lines: DataFrame, token: int = 1) -> DataFrame:
    """CSV history lines as landed text bars, fields taken by position.

    Line 1 of each file is its header.  Data lines split at commas outside
    double quotes, quotes are removed, blank lines are skipped, missing fields
    are NULL and extra fields ignored.  ``object_name`` is the file name.
    """
    from barlake.functions.messages import csv_fields_quoted

    body = lines.filter((F.col("line_no") != 1) & (F.trim(F.regexp_replace("line", "\r$", "")) != ""))
    fields = csv_fields_quoted(F.col("line"))
    return body.select(
        symbol_from_file_name(F.col("file_name"), token).alias("symbol"),
        *[F.get(fields, i).alias(c) for i, c in enumerate(TEXT_BAR_COLUMNS)],
        F.col("file_name").alias("object_name"),
        F.lit(None).cast("timestamp").alias("published_at"),
    )
