"""tidewatch: hourly page-view analytics on Spark.

Ingests hourly page-view dump lines, keeps the pages whose titles contain a
tracked keyword, gives each row its source file and a deterministic SHA-256
id, loads rows idempotently into a Parquet fact table, and reports which pages
and companies draw the most views and whether that interest is rising or
falling.  Everything is expressed as DataFrame transformations so that Catalyst
plans the scans, joins and aggregations.
"""

__all__ = ["session", "schemas"]
