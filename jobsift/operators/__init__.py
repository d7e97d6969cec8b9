"""Table operators: normalization, scoring, dedupe, counters, search, replies, analytics."""
