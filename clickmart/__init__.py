"""clickmart: e-commerce clickstream and ad-click analytics on Spark.

Batch reports rank categories, sessions and products, break clicks down by
city and area and measure page-to-page funnel conversion.  Streaming jobs keep
running ad counts, rank ads per area, track the last hour minute by minute and
block users who click abusively.

Everything is a DataFrame-to-DataFrame function built from Spark's own
operators; the jobs in :mod:`clickmart.plans` wire them to tables on disk.
"""

__version__ = "0.1.0"
