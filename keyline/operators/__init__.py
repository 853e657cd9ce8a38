"""DataFrame operators: per-key timelines, one-to-one matching, running scans, lists and
maps, expiring lookups, hot-key splitting and global positions."""
