"""revline: a Spark-native sales-reporting engine.

Transaction deliveries are settled by key, cleaned, typed, rolled up into
monthly and quarterly revenue reports, scored into A/B/C customer ratings and
forecast with multiplicative Holt-Winters, one series per key, all as
DataFrame transformations that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
