"""Approximate aggregations with known error bounds, for cases where exact results would shuffle every distinct value."""
