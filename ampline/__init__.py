"""ampline: charging-usage pipelines on Spark.

Turns usage transactions from several charging-service providers into one
canonical stream and keeps running totals on it: raw JSON feeds are decoded
and validated, id mappings are rebuilt from their changelogs and joined in,
ids, units and timestamps are normalised, and counts and energy sums per
customer and per station are kept as tables or rendered as metrics text. The
same DataFrame operators run in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
