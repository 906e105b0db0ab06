"""Jobs that maintain the source tables: settlement, billing, updates and opening lists."""
