"""Structured Streaming jobs: landing replies, publishing the spread report,
keeping the threshold check current and emitting spread alerts."""
