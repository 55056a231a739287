"""Medallion data lake: bronze, silver, gold and master tables, table versioning, and incremental loads."""
