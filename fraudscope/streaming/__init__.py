"""Structured Streaming versions of enrichment, monthly fraud counts and scoring."""
