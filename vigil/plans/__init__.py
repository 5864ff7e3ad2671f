"""Whole jobs composed from the operators: replays, batch job and counts."""
