"""Maintenance of the shop's tables: audits, incremental loads, account changes and data erasure."""
