"""Incremental table maintenance: merges, corrections, rollbacks and compaction without full rebuilds."""
