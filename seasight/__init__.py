"""Hotel revenue and competitor-price analytics on Apache Spark.

The package turns stored travel-site result pages into competitor price
snapshots, loads landing tables through data-quality rules, foreign-key checks
and key-based appends, and computes daily and monthly revenue marts.  Every
operator takes and returns DataFrames so that Catalyst can plan the whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
