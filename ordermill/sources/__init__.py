"""Readers for the shop feeds: parquet table folders and raw CSV drops."""

from ordermill.sources.feeds import ShopTables, as_date
from ordermill.sources.order_files import (
    latest_file_date,
    order_file_listing,
    order_file_of_day,
    readable_order_files,
    typed_orders,
)
from ordermill.sources.snapshots import latest_snapshot_date, snapshot_as_of

__all__ = [
    "ShopTables", "as_date", "latest_file_date", "latest_snapshot_date", "order_file_listing",
    "order_file_of_day", "readable_order_files", "snapshot_as_of", "typed_orders",
]
