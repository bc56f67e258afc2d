"""Structured Streaming queries: live aggregates, subscriptions, upserts."""
