"""Structured Streaming jobs: the same merges and flattening as the batch jobs, fed by
files as they land, with checkpointed progress and state kept in the Silver tables."""
