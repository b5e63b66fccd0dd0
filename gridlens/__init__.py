"""gridlens: building-energy analytics as composable Spark DataFrame jobs.

Raw meter readings, weather observations, building attributes and tariffs go in;
cleaned hourly consumption, an enriched fact table and the summaries, statistics,
anomaly lists and dashboard tables built on it come out. Every step is a plain
``DataFrame -> DataFrame`` function made of built-in Spark expressions, so the
work is planned by Catalyst and distributed by Spark.
"""

__version__ = "0.1.0"
