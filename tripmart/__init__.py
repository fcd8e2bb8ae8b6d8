"""tripmart: taxi-trip ELT on Spark.

Monthly trip files and raw API responses go in; typed staging tables, a
deduplicated and enriched trip fact, dimensions, incrementally maintained
tables, revenue reports and data-quality results come out.  Every step is a
function over DataFrames, so Catalyst plans the whole chain and nothing but
small parameter lists ever passes through the Spark driver.
"""

__all__ = ["session", "workspace", "schemas"]
