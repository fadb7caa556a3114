"""Structured Streaming jobs that tolerate restarts, batch replays and duplicate requests."""
