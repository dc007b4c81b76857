"""The same queries stated in DuckDB SQL, over tables registered as views by name.

They state what the Spark jobs return and serve as an independent check of
them; they are not used by the jobs.  Shared pieces (typing, cleaning, the
compat indicator windows) are composed from the fragments below.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

# Decimal number with optional sign, fraction and exponent; NaN in any case.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN = r"^(?i)nan$"


def _trim(expr: str) -> str:
    return f"trim({expr})"


def _measure(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{_NAN}') THEN 'NaN'::DOUBLE END"
    )


def _layout(text: str, pattern: str, fmt: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN try_strptime({text}, '{fmt}') END"


def _bar_time(col: str, slash: bool = False) -> str:
    t = _trim(col)
    parts = [
        _layout(t, r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "%Y-%m-%d %H:%M:%S"),
        _layout(t, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"),
    ]
    if slash:
        parts += [
            _layout(t, r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "%Y/%m/%d %H:%M:%S"),
            _layout(t, r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "%Y/%m/%d"),
        ]
    return f"CAST(coalesce({', '.join(parts)}) AS TIMESTAMP)"


_MEASURES = ["open", "high", "low", "close", "volume"]
_BAR = "symbol, timestamp, open, high, low, close, volume"
_ORDER = "timestamp ASC NULLS FIRST, open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST"

TYPED_BARS = (
    f"SELECT symbol, {_bar_time('timestamp')} AS timestamp, "
    + ", ".join(f"{_measure(m)} AS {m}" for m in _MEASURES)
    + ", object_name, published_at FROM landed_bars"
)

CLEAN_BARS_CTE = f"""clean AS (
  SELECT DISTINCT {_BAR} FROM ({TYPED_BARS}) t
  WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
)"""

CLEAN_LANDED_BARS = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"

DESCRIBE_BARS = f"""WITH typed AS ({TYPED_BARS})
SELECT 'count' AS summary, {', '.join(f'CAST(count({m}) AS DOUBLE) AS {m}' for m in _MEASURES)} FROM typed
UNION ALL SELECT 'mean', {', '.join(f'avg({m})' for m in _MEASURES)} FROM typed
UNION ALL SELECT 'stddev', {', '.join(f'stddev_samp({m})' for m in _MEASURES)} FROM typed
UNION ALL SELECT 'min', {', '.join(f'min({m})' for m in _MEASURES)} FROM typed
UNION ALL SELECT 'max', {', '.join(f'max({m})' for m in _MEASURES)} FROM typed"""

BAR_COUNTS = f"""WITH {CLEAN_BARS_CTE},
loaded AS (SELECT symbol, count(*) AS loaded FROM landed_bars GROUP BY symbol),
kept AS (SELECT symbol, count(*) AS clean, count(DISTINCT timestamp) AS served FROM clean GROUP BY symbol)
SELECT l.symbol, CAST(l.loaded AS BIGINT) AS loaded, CAST(coalesce(k.clean, 0) AS BIGINT) AS clean,
       CAST(coalesce(k.served, 0) AS BIGINT) AS served
FROM loaded l LEFT JOIN kept k ON l.symbol IS NOT DISTINCT FROM k.symbol"""

_PARTS = """CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
  CAST(week(timestamp) AS INTEGER) AS week, CAST(day(timestamp) AS INTEGER) AS day,
  CAST(dayofweek(timestamp) + 1 AS INTEGER) AS dayofweek, CAST(dayofyear(timestamp) AS INTEGER) AS dayofyear,
  CAST(hour(timestamp) AS INTEGER) AS hour, CAST(minute(timestamp) AS INTEGER) AS minute,
  CAST(second(timestamp) AS INTEGER) AS second, CAST(quarter(timestamp) AS INTEGER) AS quarter"""

CALENDAR_FEATURES = f"""WITH {CLEAN_BARS_CTE}
SELECT {_BAR}, {_PARTS},
  day(timestamp) = 1 AS is_month_start, day(timestamp) = 31 AS is_month_end,
  dayofyear(timestamp) = 1 AS is_year_start, dayofyear(timestamp) = 365 AS is_year_end,
  year(timestamp) % 4 = 0 AS is_leap_year, dayofweek(timestamp) IN (0, 6) AS is_weekend
FROM clean"""

CALENDAR_FEATURES_STANDARD = f"""WITH {CLEAN_BARS_CTE}
SELECT {_BAR}, {_PARTS},
  day(timestamp) = 1 AS is_month_start, CAST(timestamp AS DATE) = last_day(CAST(timestamp AS DATE)) AS is_month_end,
  month(timestamp) = 1 AND day(timestamp) = 1 AS is_year_start,
  month(timestamp) = 12 AND day(timestamp) = 31 AS is_year_end,
  (year(timestamp) % 4 = 0 AND year(timestamp) % 100 <> 0) OR year(timestamp) % 400 = 0 AS is_leap_year,
  dayofweek(timestamp) IN (0, 6) AS is_weekend
FROM clean"""


def _mean(expr: str, rows: int, partition: str = "symbol, year(timestamp)") -> str:
    """Trailing mean; frames over 16 rows are summed in pieces of 16, oldest first."""
    over = f"OVER (PARTITION BY {partition} ORDER BY {_ORDER} ROWS BETWEEN"
    if rows <= 16:
        return f"avg({expr}) {over} {rows - 1} PRECEDING AND CURRENT ROW)"
    pieces = []
    end = 0
    while end > -rows:
        start = max(end - 15, -(rows - 1))
        pieces.append((start, end))
        end = start - 1

    def bound(k: int) -> str:
        return "CURRENT ROW" if k == 0 else f"{-k} PRECEDING"

    parts = [(f"{over} {bound(a)} AND {bound(b)})") for a, b in reversed(pieces)]
    total = " + ".join(f"coalesce(sum({expr}) {p}, 0)" for p in parts)
    count = " + ".join(f"count({expr}) {p}" for p in parts)
    return f"(({total}) / nullif({count}, 0))"


_LAG_CLOSE = f"lag(close) OVER (PARTITION BY symbol, year(timestamp) ORDER BY {_ORDER})"

_INDICATORS_CTE = f"""{CLEAN_BARS_CTE},
step1 AS (
  SELECT *, {_LAG_CLOSE} - close AS change,
    {_mean('close', 13)} - {_mean('close', 27)} AS line,
    2 * {_mean('close', 11)} AS band
  FROM clean
),
step2 AS (
  SELECT *, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
    CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
  FROM step1
),
step3 AS (
  SELECT *, {_mean('gain', 15)} AS g, {_mean('loss', 15)} AS l, {_mean('line', 10)} AS signal FROM step2
),
indicators AS (
  SELECT {_BAR},
    100 - 100 / (1 + CASE WHEN l = 0 THEN NULL ELSE g / l END) AS rsi,
    signal AS ma_macd_close, line - signal AS macd_histogram_close,
    band AS bollinger_bands_upper_close, -band AS bollinger_bands_lower_close
  FROM step3
)"""

TECHNICAL_INDICATORS = f"WITH {_INDICATORS_CTE} SELECT * FROM indicators"

MOVING_AVERAGE = f"WITH {CLEAN_BARS_CTE} SELECT {_BAR}, {_mean('close', 11)} AS ma_close FROM clean"

VOLATILITY = f"WITH {CLEAN_BARS_CTE} SELECT {_BAR}, {_mean('close', 11)} AS volatility_close FROM clean"

PRICE_CHANGE = f"""WITH {CLEAN_BARS_CTE}, c AS (SELECT *, {_LAG_CLOSE} - close AS change FROM clean)
SELECT {_BAR}, change, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
  CASE WHEN change < 0 THEN -change ELSE 0 END AS loss FROM c"""

RSI_ZONES = f"""WITH {_INDICATORS_CTE}
SELECT {_BAR}, rsi, CASE WHEN rsi IS NULL OR isnan(rsi) THEN NULL WHEN rsi < 30 THEN 'oversold'
  WHEN rsi < 50 THEN 'low' WHEN rsi <= 70 THEN 'high' ELSE 'overbought' END AS zone
FROM indicators"""

CHRONOLOGICAL_INDEX = f"""WITH {CLEAN_BARS_CTE}
SELECT {_BAR}, CAST(row_number() OVER (PARTITION BY symbol ORDER BY {_ORDER}) - 1 AS BIGINT) AS idx FROM clean"""


def _standard_frame(select: str) -> str:
    return f"""WITH {CLEAN_BARS_CTE},
counted AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_ORDER}) AS k,
    avg(close) OVER (PARTITION BY symbol ORDER BY {_ORDER} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m,
    stddev_pop(close) OVER (PARTITION BY symbol ORDER BY {_ORDER} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sd
  FROM clean WHERE close IS NOT NULL AND NOT isnan(close)
)
SELECT {_BAR}, {select} FROM counted
UNION ALL
SELECT {_BAR}, {', '.join('NULL::DOUBLE' for _ in select.split(','))} FROM clean WHERE close IS NULL OR isnan(close)"""


MOVING_AVERAGE_STANDARD = _standard_frame("CASE WHEN k >= 10 THEN m END AS sma")
VOLATILITY_STANDARD = _standard_frame("CASE WHEN k >= 10 THEN sd END AS volatility")
BOLLINGER_STANDARD = _standard_frame(
    "CASE WHEN k >= 10 THEN m END AS middle_band, CASE WHEN k >= 10 THEN m + 2 * sd END AS upper_band, "
    "CASE WHEN k >= 10 THEN m - 2 * sd END AS lower_band"
)

_NUMBERS = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in _MEASURES)

FILL_DROP_BARS = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean WHERE {_NUMBERS}"

FILL_ZERO_BARS = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, timestamp, {', '.join(f'CASE WHEN {m} IS NULL OR isnan({m}) THEN 0.0 ELSE {m} END AS {m}' for m in _MEASURES)}
FROM clean"""

FILL_MEAN_BARS = f"""WITH {CLEAN_BARS_CTE},
means AS (SELECT symbol, {', '.join(f'avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS mean_{m}' for m in _MEASURES)}
          FROM clean GROUP BY symbol)
SELECT c.symbol, c.timestamp,
  {', '.join(f'CASE WHEN c.{m} IS NULL OR isnan(c.{m}) THEN means.mean_{m} ELSE c.{m} END AS {m}' for m in _MEASURES)}
FROM clean c JOIN means ON c.symbol = means.symbol"""

MONTHLY_PERFORMANCE = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, avg(close) AS close
FROM clean GROUP BY ALL"""

YEARLY_PERFORMANCE = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, CAST(year(timestamp) AS INTEGER) AS year, avg(close) AS close FROM clean GROUP BY ALL"""

PREVIEW_BARS = f"""WITH {CLEAN_BARS_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY symbol ASC NULLS FIRST, {_ORDER}) AS INTEGER) AS pos
FROM clean ORDER BY symbol ASC NULLS FIRST, {_ORDER} LIMIT 20"""

ATTACH_PREDICTIONS = f"""WITH {CLEAN_BARS_CTE},
predictions AS (SELECT symbol, timestamp, close AS forecast FROM clean WHERE close IS NOT NULL AND NOT isnan(close))
SELECT c.*, p.forecast FROM clean c LEFT JOIN predictions p ON c.symbol = p.symbol AND c.timestamp = p.timestamp"""

FORECAST_CALENDAR = f"""WITH {CLEAN_BARS_CTE},
latest AS (SELECT symbol, CAST(max(timestamp) AS DATE) AS d FROM clean GROUP BY symbol)
SELECT symbol, CAST(k AS INTEGER) AS step,
  CAST(d + CAST((7 - dayofweek(d)) % 7 + 7 * (k - 1) AS INTEGER) AS DATE) AS timestamp
FROM latest, range(1, 31) r(k)"""

PARSE_BAR_DATES = f"SELECT object_name, timestamp AS raw, {_bar_time('timestamp', slash=True)} AS parsed FROM landed_bars"

_WINNERS_CTE = f"""winners AS (
  SELECT {_BAR} FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY published_at DESC, object_name DESC) AS rn
    FROM ({TYPED_BARS}) t WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
  ) WHERE rn = 1
)"""

APPLY_BAR_REVISIONS = f"""WITH {_WINNERS_CTE},
merged AS (
  SELECT {_BAR}, CAST(0 AS BIGINT) AS version FROM winners
  UNION ALL
  SELECT symbol, CAST(timestamp AS TIMESTAMP), open, high, low, close, volume, CAST(version AS BIGINT) FROM bar_revisions
)
SELECT {_BAR}, version FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY version DESC) AS rn FROM merged
) WHERE rn = 1"""

MESSAGE_REDELIVERIES = """WITH names AS (
  SELECT 'historical-data-' || topic || '-' || partition || '-' || "offset" || '.parquet' AS object_name FROM flat_messages
  UNION ALL
  SELECT 'stock-data-' || topic || '-' || partition || '-' || "offset" || '.parquet' FROM intraday_messages
)
SELECT object_name, CAST(count(*) AS BIGINT) AS deliveries FROM names GROUP BY object_name HAVING count(*) >= 2"""

BACKFILL_REQUESTS = """WITH chosen AS (
  SELECT symbol, interval, months_back FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY added_at DESC, months_back DESC) AS rn
    FROM watchlist WHERE active AND months_back IS NOT NULL
  ) WHERE rn = 1
)
SELECT symbol, interval, strftime(date_trunc('month', current_date) - to_months(CAST(n AS INTEGER)), '%Y-%m') AS month,
  CAST(n AS INTEGER) AS seq
FROM chosen, range(0, 1000) r(n) WHERE n < months_back"""

_CORRELATION_COLUMNS = [*_MEASURES, "rsi", "ma_macd_close", "macd_histogram_close",
                        "bollinger_bands_upper_close", "bollinger_bands_lower_close"]


def _correlation_sql() -> str:
    pairs = list(combinations_with_replacement(_CORRELATION_COLUMNS, 2))
    sums = []
    cells = []
    for i, (x, y) in enumerate(pairs):
        both = f"{x} IS NOT NULL AND NOT isnan({x}) AND {y} IS NOT NULL AND NOT isnan({y})"
        xv, yv = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
        sums.append(f"regr_sxy({yv}, {xv}) AS sxy{i}, regr_sxx({yv}, {xv}) AS sxx{i}, regr_syy({yv}, {xv}) AS syy{i}")
        r = (
            f"CASE WHEN sxx{i} > 0 AND syy{i} > 0 THEN 1.0 END" if x == y
            else f"CASE WHEN sxx{i} > 0 AND syy{i} > 0 THEN sxy{i} / sqrt(sxx{i} * syy{i}) END"
        )
        cells.append(f"SELECT symbol, '{x}' AS x, '{y}' AS y, {r} AS r FROM m")
        if x != y:
            cells.append(f"SELECT symbol, '{y}' AS x, '{x}' AS y, {r} AS r FROM m")
    return (
        f"WITH {_INDICATORS_CTE}, m AS (SELECT symbol, {', '.join(sums)} FROM indicators GROUP BY symbol)\n"
        + "\nUNION ALL ".join(cells)
    )


CORRELATION_MATRIX = _correlation_sql()

_SERIES_PATH = '$."Time Series (60min)"'

INTRADAY_DOCUMENT_STATUS = f"""WITH docs AS (
  SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset" FROM intraday_messages
),
typed AS (
  SELECT key, partition, "offset",
    coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT' AS is_object,
    CASE WHEN coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS keys,
    CASE WHEN coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
         THEN json_type(value, '{_SERIES_PATH}') END AS series_type,
    CASE WHEN coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
         THEN json_extract(value, '{_SERIES_PATH}') END AS series
  FROM docs
),
classified AS (
  SELECT *, CASE WHEN NOT is_object THEN 'unparsable'
    WHEN series_type = 'OBJECT' THEN 'bars'
    WHEN list_contains(keys, 'Note') THEN 'note'
    WHEN list_contains(keys, 'Error Message') THEN 'error'
    WHEN list_contains(keys, 'Information') THEN 'information'
    ELSE 'other' END AS status
  FROM typed
)
SELECT key AS symbol, partition, "offset",
  status, CAST(CASE WHEN status = 'bars' THEN len(json_keys(series)) ELSE 0 END AS INTEGER) AS entries
FROM classified"""

ARCHIVE_MESSAGE_PAYLOADS = """WITH messages AS (
  SELECT topic, partition, "offset", value FROM flat_messages
  UNION ALL SELECT topic, partition, "offset", value FROM intraday_messages
  UNION ALL SELECT topic, partition, "offset", value FROM film_messages
)
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value AS payload
FROM messages WHERE value IS NOT NULL"""

CSV_HISTORY_TO_LANDED = """WITH lines AS (
  SELECT split_part(regexp_replace(file_name, '\\.csv$', ''), '_', 1) AS symbol,
    string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM csv_lines WHERE line_no <> 1
)
SELECT symbol, f[1] AS timestamp, f[2] AS open, f[3] AS high, f[4] AS low, f[5] AS close, f[6] AS volume
FROM lines WHERE len(f) >= 6"""

FILM_RATINGS = """WITH docs AS (
  SELECT DISTINCT ON (topic, partition, "offset") "offset", value FROM film_messages
),
records AS (
  SELECT "offset", json_extract_string(value, '$.Title') AS title, json_extract(value, '$.Ratings') AS ratings,
    json_extract_string(value, '$.Response') AS response
  FROM docs WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
),
found AS (
  SELECT *, CASE WHEN json_type(ratings) = 'ARRAY' THEN json_array_length(ratings) ELSE 0 END AS n
  FROM records WHERE response IS NULL OR response <> 'False'
)
SELECT CAST("offset" AS BIGINT) AS "offset", title, CAST(i + 1 AS INTEGER) AS position,
  json_extract_string(ratings, '$[' || i || '].Source') AS source,
  json_extract_string(ratings, '$[' || i || '].Value') AS value
FROM (SELECT "offset", title, ratings, unnest(range(CAST(n AS BIGINT))) AS i FROM found WHERE n > 0)
UNION ALL
SELECT CAST("offset" AS BIGINT), title, NULL, NULL, NULL FROM found WHERE n = 0"""
