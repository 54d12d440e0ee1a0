"""Reusable DataFrame operators: keep-first/keep-last deduplication, key joins
that never match or gather NULL keys, orphan search, and dated version history."""
