"""Table readers, the feature store with its audit log, and the landing loader."""
