"""Batch jobs that write stores, and the named queries over the shop's tables."""
