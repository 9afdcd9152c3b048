"""Structured Streaming jobs: continuous daily facts from the order feed and the landed-chunk sync."""
