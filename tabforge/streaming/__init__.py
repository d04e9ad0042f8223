"""Incremental maintenance: batch upserts by receipt day and Structured Streaming jobs."""
