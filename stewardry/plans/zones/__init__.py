"""The zone master: duplicates, golden records, similar names, references from trips, and the change feed."""
