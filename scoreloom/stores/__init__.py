"""Stored tables that are maintained by incremental merges instead of full rebuilds."""
