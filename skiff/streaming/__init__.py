"""Structured Streaming jobs: moderation, unique senders and price windows."""
