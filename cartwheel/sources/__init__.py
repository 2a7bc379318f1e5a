"""Reading the shop tables and feeds with their declared schemas."""

from cartwheel.sources.tables import ShopTables, read_feed, read_shop, read_table, stream_feed

__all__ = ["ShopTables", "read_feed", "read_shop", "read_table", "stream_feed"]
