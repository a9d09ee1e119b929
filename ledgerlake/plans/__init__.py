"""Multi-step jobs that write tables: refreshes, loads, snapshots and table rewrites."""
