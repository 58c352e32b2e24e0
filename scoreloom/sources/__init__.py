"""I/O layer: explicit schemas, feed and sheet parsing, report output and scratch storage."""
