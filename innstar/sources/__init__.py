"""Feed and database readers, table storage and the load log."""
