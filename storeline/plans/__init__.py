"""Runnable jobs: each takes (spark, store_root) and returns a DataFrame, or writes results."""
