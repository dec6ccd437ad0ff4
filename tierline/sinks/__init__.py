"""Writers: partition-replacing Parquet writes, append by name, the
versioned current-member dimension, layer tables, views and compaction."""
