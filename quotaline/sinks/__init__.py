"""Publishing of reports to path-based tables: create when absent, upsert, insert-if-new."""
