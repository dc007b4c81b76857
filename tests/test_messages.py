"""Landing of end-of-day and intraday messages, CSV replay, film records, archives."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from barlake.functions.messages import parse_flat_bar
from barlake.operators import cleaning, ingest
from barlake.schemas import CLEAN_BAR_SCHEMA, MESSAGE_SCHEMA

T0 = datetime(2024, 1, 8, 21)


def messages(spark, values, topic="eod-bars"):
    rows = [(k, v, topic, 0, i, T0) for i, (k, v) in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


GOOD = '{"timestamp": "2023-12-08", "open": "9.50", "high": "10.25", "low": "9.00", "close": "10.00", "volume": "1000"}'


def test_flat_messages_land_good_and_reject_bad(spark):
    values = [
        ("ABC", GOOD),
        ("ABC", '{"volume": 1200, "close": 72.08, "low": "1", "high": "2", "open": "1", "timestamp": "2023-12-15", "adjusted_close": "9"}'),
        ("ABC", '{"timestamp": "2023-12-22", "open": "1", "high": "2", "low": "1", "close": "2"}'),
        ("ABC", '{"timestamp": "2023-12-29", "open": "1", "high": "2", "low": "1", "close": null, "volume": "5"}'),
        ("ABC", '{"timestamp": "2023-12-29", "open": "1"'),
        ("ABC", "2023-12-29,1,2,1,2,5"),
        ("ABC", None),
        (None, GOOD),
    ]
    landing = ingest.land_flat_messages(messages(spark, values))
    landed = landing.landed.orderBy("object_name").collect()
    assert [r.close for r in landed] == ["10.00", "72.08", "10.00"]
    assert landed[1].volume == "1200" and landed[2].symbol is None
    assert landed[0].object_name == "historical-data-eod-bars-0-0.parquet"
    reasons = {r.offset: r.reason for r in landing.rejects.collect()}
    assert set(reasons) == {2, 3, 4, 5, 6}
    assert reasons[2].startswith("missing or null field: volume") and reasons[6] == "null value"


def test_redelivered_message_lands_once(spark):
    df = messages(spark, [("ABC", GOOD)])
    assert ingest.land_flat_messages(df.unionByName(df)).landed.count() == 1


DOC = {
    "Meta Data": {"2. Symbol": "ABC"},
    "Time Series (60min)": {
        "2024-01-05 11:00:00": {"1. open": "19.5", "2. high": "20.5", "3. low": "19.0", "4. close": "20.0", "5. volume": "300"},
        "2024-01-05 10:00:00": {"1. open": "19.0", "2. high": "19.8", "3. low": "18.9", "4. close": "19.5", "5. volume": "250"},
        "2024-01-05 09:00:00": {"1. open": "19.0", "2. high": "19.8", "3. low": "18.9", "4. close": "19.5"},
    },
}


def test_intraday_documents_explode_and_reject(spark):
    values = [
        ("ABC", json.dumps(DOC, indent=2)),
        ("ABC", '{"Note": "limit reached"}'),
        ("ABC", '{"Time Series (15min)": {}}'),
        ("ABC", '{"Time Series (60min)": {"2024-01'),
    ]
    df = messages(spark, values, topic="intraday-docs")
    landing = ingest.land_intraday_messages(df)
    assert sorted(r.timestamp for r in landing.landed.collect()) == ["2024-01-05 10:00:00", "2024-01-05 11:00:00"]
    reasons = sorted(r.reason for r in landing.rejects.collect())
    assert reasons.count("incomplete entry") == 1 and len(reasons) == 4
    status = {r.offset: (r.status, r.entries) for r in ingest.intraday_document_status(df).collect()}
    assert status == {0: ("bars", 3), 1: ("note", 0), 2: ("other", 0), 3: ("unparsable", 0)}


def test_csv_replay_and_landing(spark):
    lines = spark.createDataFrame(
        [
            ("weekly_ABC.csv", 1, "﻿timestamp,open,high,low,close,volume"),
            ("weekly_ABC.csv", 2, "2023-12-15,10.00,12.50,9.75,12.00,1200\r"),
            ("weekly_ABC.csv", 3, "2023-12-08,9.50,10.25,9.00,10.00"),
            ("weekly_ABC.csv", 4, ""),
            ("weekly_ABC.csv", 5, "timestamp,open,high,low,close,volume"),
            ("weekly_ABC.csv", 6, "2023-12-01,1,2,1,2,3,extra"),
        ],
        "file_name string, line_no long, line string",
    )
    replay = ingest.replay_csv_lines(lines, token=2)
    msgs = replay.messages.orderBy("line_no").collect()
    assert [m.line_no for m in msgs] == [2, 5, 6] and {m.key for m in msgs} == {"ABC"}
    assert json.loads(msgs[0].value) == {
        "timestamp": "2023-12-15", "open": "10.00", "high": "12.50", "low": "9.75", "close": "12.00", "volume": "1200"
    }
    assert sorted(r.line_no for r in replay.rejects.collect()) == [3, 4]
    landed = ingest.land_flat_messages(ingest.replay_as_messages(replay.messages)).landed
    assert landed.count() == 3


def test_published_bars_read_back_as_the_clean_bars(spark):
    bars = spark.createDataFrame(
        [("A", datetime(2024, 1, 5, 10), 1.1, 2.0, float("nan"), None, 16777217.0),
         ("B", datetime(2024, 1, 5), 1e-7, 3.5e12, 1.0, 2.0, 3.0)],
        CLEAN_BAR_SCHEMA,
    )
    published = ingest.publish_bars(bars)
    parsed = published.select(F.col("key").alias("symbol"), parse_flat_bar(F.col("value")).alias("bar")).select(
        "symbol", "bar.*"
    )
    back = cleaning.type_bars(parsed)
    assert bars.exceptAll(back).count() == 0 and back.exceptAll(bars).count() == 0


def test_film_records_and_ratings(spark):
    # Film records below are made up for the test.
    film = {"Title": "Été", "Year": "1999", "Ratings": [{"Source": "A", "Value": "7/10"}, {"Source": "B", "Value": "80%"}],
            "Response": "True", "imdbRating": "N/A"}
    values = [
        ("ete", json.dumps(film)),
        ("none", json.dumps({"Title": "Bare", "Response": "True", "Ratings": []})),
        ("missing", '{"Response": "False", "Error": "Movie not found!"}'),
        ("broken", "not json"),
    ]
    df = messages(spark, values, topic="film-docs")
    records = ingest.film_records(df)
    got = {r.key: r for r in records.landed.collect()}
    assert got["ete"].title == "Été" and got["ete"].imdbrating == "N/A" and len(got["ete"].ratings) == 2
    assert got["missing"].response == "False" and got["missing"].title is None
    assert records.rejects.count() == 1
    ratings = sorted((r.title, r.position, r.source) for r in ingest.film_ratings(records.landed).collect())
    assert ratings == [("Bare", None, None), ("Été", 1, "A"), ("Été", 2, "B")]


def test_redeliveries_by_lineage_name(spark):
    flat = messages(spark, [("A", GOOD), ("A", GOOD)])
    flat = flat.unionByName(flat.filter("offset = 0"))
    intraday = messages(spark, [("A", "{}")], topic="intraday-docs")
    got = {r.object_name: r.deliveries for r in ingest.message_redeliveries(flat, intraday).collect()}
    assert got == {"historical-data-eod-bars-0-0.parquet": 2}


def test_numbers_land_as_they_were_written(spark):
    bar = '{"timestamp": "a 1.50 \\" 2.0", "open": 1.50, "high":12000000.0, "low" : -1e5 ,"close":"7.10","volume":[1.50, "x"]}'
    row = ingest.land_flat_messages(messages(spark, [("ABC", bar)])).landed.first()
    assert (row.timestamp, row.open, row.high, row.low, row.close) == ('a 1.50 " 2.0', "1.50", "12000000.0", "-1e5", "7.10")
    assert json.loads(row.volume) == [1.5, "x"]
    entry = '{"1. open": 1.50, "2. high": 12000000.0, "3. low": "0.10", "4. close": 1e5, "5. volume": 7}'
    first = entry.replace("1.50", "9.90")
    document = f'{{"Time Series (60min)": {{"2024-01-05 11:00:00": {first}, "2024-01-05 10:00:00": {entry}, "2024-01-05 11:00:00": {entry}}}}}'
    rows = ingest.land_intraday_messages(messages(spark, [("ABC", document)])).landed.collect()
    assert sorted(r.timestamp[11:13] for r in rows) == ["10", "11"]
    assert {(r.open, r.high, r.low, r.close, r.volume) for r in rows} == {("1.50", "12000000.0", "0.10", "1e5", "7")}


def test_long_documents_without_numbers_are_read(spark):
    entries = {f"2024-01-05 {k}": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"} for k in range(5000)}
    value = json.dumps({"Time Series (60min)": entries})
    assert ingest.land_intraday_messages(messages(spark, [("ABC", value)])).landed.count() == 5000
