"""starforge: taxi-trip loads into a star schema, and the reports over it, on Spark.

Raw trip rows (from landing CSV files or a stored table) are normalized into
seven dimensions with dense, reproducible 64-bit surrogate ids and a fact table,
published as catalog tables, refreshed when new files land, and joined back into
a wide master table for dashboards and SQL.
"""

__version__ = "0.1.0"
