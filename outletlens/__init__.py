"""Daily sales analytics for outlets that sell through several delivery channels, on Spark.

Every job is a DataFrame plan over whole tables: all outlets and days at once, so a report for one
outlet and period is only a filter on a result.
"""

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2025-06-30"
DEFAULT_AS_OF = "2025-07-01"
DEFAULT_CUTOFF = "2025-05-31"  # the last day that the stat store holds for all outlets
