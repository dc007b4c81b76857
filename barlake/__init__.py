"""barlake: market time-series analytics on Spark.

Bars (symbol, timestamp, open, high, low, close, volume) are landed from
message topics and CSV history, cleaned, enriched with calendar features,
technical indicators and a regression estimate, served from a keyed table and
summarised into report tables and forecasts.  Every operator is a function
from DataFrame to DataFrame so batch and streaming jobs share them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
