"""Tables updated incrementally by Structured Streaming as actions arrive."""
