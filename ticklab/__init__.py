"""ticklab: asset-price monitoring on Spark.

Landed quote polls become price ticks; ticks become rolling trend indicators
(moving average, volatility, momentum, direction label); quality checks audit the
tick and trend tables; serving views, pivots, summaries and a daily report read
them. Every job is a DataFrame plan, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
