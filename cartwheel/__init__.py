"""cartwheel: turn raw e-commerce event exports into a clean, enriched fact table on Spark.

The package loads headed CSV exports and monthly event tables, removes repeated events
(exact copies and near-simultaneous repeats within one second), attaches item attributes
without changing the row count, publishes results as catalog or JDBC tables with safe
swaps, and returns reconciliation and data-quality reports as small DataFrames.
"""

from cartwheel.schema import EVENT_COLUMNS, EVENT_KEY, ITEM_ATTRIBUTES, ITEM_COLUMNS, MONTH_TABLES

__all__ = ["EVENT_COLUMNS", "EVENT_KEY", "ITEM_ATTRIBUTES", "ITEM_COLUMNS", "MONTH_TABLES"]
