"""Archive maintenance jobs. Each rewrites only the affected partitions and is safe to rerun."""
