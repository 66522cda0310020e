"""Jobs assembled from the operators: incremental runs, compaction and named jobs per query."""
