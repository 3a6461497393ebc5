"""Origin-destination flow analytics on Spark.

The package turns landed job-search pages and census migration files into
route tables, joins routes to the job openings at both ends, derives pressure
indices and volume tiers, and publishes the results as CSV, JSON reports and
dashboard pages. Every operator is a DataFrame transformation; only sources and
sinks touch storage.
"""

__version__ = "0.1.0"
