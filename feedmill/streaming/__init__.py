"""Structured Streaming jobs that incrementally process data added since their last run."""
