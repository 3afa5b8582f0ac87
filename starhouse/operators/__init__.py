"""Reusable DataFrame operators that hold at scale (hot keys, long histories)."""
