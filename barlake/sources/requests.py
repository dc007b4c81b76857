"""Request tables for the market-data and film web services, and their fetcher.

``backfill_requests`` lists the month requests that fetch each watched
symbol's intraday history.  ``fetch_documents`` runs the requests on the
executors in Arrow batches (one HTTP call per row) and returns one document
or error per request; publishing is a separate sink, so a failed request
never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.messages import is_json_object
from barlake.operators.serving import pick_latest


def backfill_requests(watchlist: DataFrame, anchor: str | Column | None = None) -> DataFrame:
    """(symbol, interval, month, seq): months_back months per active symbol, newest first.

    A symbol listed twice uses its row with the latest ``added_at`` (ties:
    the larger ``months_back``).  ``seq`` 0 is the anchor's own month.
    """
    if anchor is None:
        anchor_date = F.current_date()
    elif isinstance(anchor, str):
        anchor_date = F.to_date(F.lit(anchor))
    else:
        anchor_date = F.to_date(anchor)
    active = watchlist.filter(F.col("active") & F.col("months_back").isNotNull())
    chosen = pick_latest(active, ["symbol"], ["added_at", "months_back"], ["symbol", "interval", "months_back"])
    first_month = F.trunc(anchor_date, "month")
    return (
        chosen.filter(F.col("months_back") >= 1)
        .select("symbol", "interval", F.explode(F.sequence(F.lit(0), F.col("months_back") - 1)).alias("seq"))
        .select(
            "symbol",
            "interval",
            F.date_format(F.add_months(first_month, -F.col("seq")), "yyyy-MM").alias("month"),
            F.col("seq").cast("int").alias("seq"),
        )
    )


FETCH_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _http_get(url: str, timeout: float) -> str:
    from urllib.request import urlopen

    with urlopen(url, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def fetch_documents(
    requests: DataFrame,
    url_template: str,
    key_col: str,
    period_col: str,
    params: dict[str, str] | None = None,
    fetch: Callable[[str], str] | None = None,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch one document per request row on the executors.

    ``url_template`` is formatted with ``key``, ``period`` and ``params``
    (credentials come from the caller, never from this library).  Each row
    gives (key, period, url, body, error); exactly one of body and error is set.
    """
    extra = dict(params or {})
    getter = fetch or (lambda url: _http_get(url, timeout))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key, period in zip(pdf["_key"], pdf["_period"]):
                url = url_template.format(key=quote(str(key)), period=quote(str(period)), **extra)
                try:
                    rows.append((key, period, url, getter(url), None))
                except Exception as exc:
                    rows.append((key, period, url, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])

    picked = requests.select(F.col(key_col).cast("string").alias("_key"), F.col(period_col).cast("string").alias("_period"))
    return picked.mapInPandas(run, FETCH_SCHEMA)


def documents_as_messages(fetched: DataFrame, topic: str) -> DataFrame:
    """Fetched documents as (topic, key, value) messages; failed requests are left out."""
    return fetched.filter(F.col("body").isNotNull()).select(
        F.lit(topic).alias("topic"), F.col("key"), F.col("body").alias("value")
    )


def with_answers(requests: DataFrame, answers: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct request with its recorded answer (status, body) and what became of it, as ``outcome``.

    ``document`` is a successful answer that holds one JSON object; all others are to be asked
    again: ``no answer``, ``status <n>`` or ``not a document``.
    """
    outcome = (
        F.when(F.col("status").isNull(), "no answer")
        .when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(is_json_object(F.col("body")), "document")
        .otherwise("not a document")
    )
    return requests.distinct().join(answers.select(*keys, "status", "body"), keys, "left").withColumn("outcome", outcome)


def answers_as_messages(answered: DataFrame, topic: str, key: str) -> DataFrame:
    """The documents among the answers as (topic, key, value) messages."""
    return answered.where("outcome = 'document'").select(F.lit(topic).alias("topic"), F.col(key).alias("key"), F.col("body").alias("value"))
