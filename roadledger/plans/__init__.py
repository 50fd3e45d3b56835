"""Jobs that write to a store: crawling, loading, compaction and publishing."""
