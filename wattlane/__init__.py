"""wattlane: Spark-native jobs for keyed hourly time series.

The first use is a day-ahead electricity-price forecaster: raw market feeds
(prices, load, generation by fuel) are cleaned and merged into raw tables,
turned into an hourly feature matrix, split chronologically, audited, used to
train gradient-boosted regressors and scored in batch or as a stream.

Every operator is a function from DataFrames to a DataFrame built on Spark's
DataFrame, MLlib and Structured Streaming APIs, so Catalyst plans the work and
Spark partitions it.
"""

__version__ = "0.1.0"
