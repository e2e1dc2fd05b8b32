"""Structured Streaming versions of the silver job and its monitors."""
