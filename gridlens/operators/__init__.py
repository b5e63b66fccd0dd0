"""DataFrame operators: quality checks, cleaning, weather repair, joins,
summaries, statistics, anomalies and dashboard tables."""
