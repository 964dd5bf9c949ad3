"""Feed and table readers and writers: Parquet feeds, CSV deliveries, JSON records, JDBC export."""

from arrears.sources.feeds import Feeds, read_feed

__all__ = ["Feeds", "read_feed"]
