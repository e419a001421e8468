"""Writers: the report CSV, published JSON snapshots and partitioned stored tables."""
