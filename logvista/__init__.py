"""Web log analytics on Spark.

Turns raw broker messages (web server access logs, application logs and
platform system logs) into typed, time-partitioned tables; locates client
addresses in a city-level IP database with prefix and floor range joins;
screens traffic against IP blocklists; traces application log lines to the
HTTP requests that caused them; and keeps note-store snapshots, patches and
log archives.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so the same code runs in batch and in Structured
Streaming micro-batches.
"""

from logvista.session import build_session, shared_root, new_run_dir, as_of_literal

__all__ = ["build_session", "shared_root", "new_run_dir", "as_of_literal"]
