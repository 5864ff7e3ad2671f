"""Structured Streaming jobs that keep rule state and alert as data arrives."""
