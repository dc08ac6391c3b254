"""agripanel: a Spark-native commodity market panel and price forecasting library.

The library turns scraped market, weather, trade and crop report tables into a clean
market-by-month panel, derives and selects time-series features, and fits a
forecasting ensemble for every market in parallel.  Every step is a
``DataFrame -> DataFrame`` operator; the ``plans`` package composes them into jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
