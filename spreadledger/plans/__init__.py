"""End-to-end batch jobs: landing replies, refreshing the spread report, and
building or incrementally maintaining the warehouse."""
