"""Schemas and column lists shared by the operators."""

from pyspark.sql import types as T

MEASURES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "timestamp", *MEASURES]
TEXT_BAR_COLUMNS = ["timestamp", *MEASURES]

# Total order of bars within a series: time first, then the measures, so that
# differing bars with one timestamp still get a stable position.
BAR_ORDER = ["timestamp", *MEASURES]

CLEAN_BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

LANDED_BAR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["symbol", *TEXT_BAR_COLUMNS, "object_name"]]
    + [T.StructField("published_at", T.TimestampType())]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

CALENDAR_PARTS = [
    "year", "month", "week", "day", "dayofweek", "dayofyear",
    "hour", "minute", "second", "quarter",
]
CALENDAR_FLAGS = [
    "is_month_start", "is_month_end", "is_year_start",
    "is_year_end", "is_leap_year", "is_weekend",
]

COMPAT_INDICATORS = [
    "rsi",
    "ma_macd_close",
    "macd_histogram_close",
    "bollinger_bands_upper_close",
    "bollinger_bands_lower_close",
]

STANDARD_INDICATORS = [
    "sma", "rsi", "macd_line", "macd_signal", "macd_histogram",
    "middle_band", "upper_band", "lower_band",
]

# The enriched export: bar, calendar, indicators, model estimate.
ENRICHED_COLUMNS = [*BAR_COLUMNS, *CALENDAR_PARTS, *CALENDAR_FLAGS, *COMPAT_INDICATORS, "forecast"]

FILM_TEXT_FIELDS_BEFORE_RATINGS = [
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "Awards", "Poster",
]
FILM_TEXT_FIELDS_AFTER_RATINGS = [
    "Metascore", "imdbRating", "imdbVotes", "imdbID", "Type", "DVD",
    "BoxOffice", "Production", "Website", "Response",
]
RATING_SCHEMA = T.StructType(
    [T.StructField("Source", T.StringType()), T.StructField("Value", T.StringType())]
)
FILM_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in FILM_TEXT_FIELDS_BEFORE_RATINGS]
    + [T.StructField("Ratings", T.ArrayType(RATING_SCHEMA))]
    + [T.StructField(f, T.StringType()) for f in FILM_TEXT_FIELDS_AFTER_RATINGS]
)
