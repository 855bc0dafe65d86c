"""Streaming tables updated incrementally from late-arriving and out-of-order register files."""
