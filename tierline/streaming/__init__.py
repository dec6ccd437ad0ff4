"""Structured Streaming jobs: landed files consumed as they arrive, merged
into the current-member dimension and the redemption fact per micro-batch."""
