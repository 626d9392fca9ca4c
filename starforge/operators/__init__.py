"""Generic operators: dense surrogate keys, skew-aware lookup joins, duplicates, as-of lookups."""
