"""Readers, decoders and sinks for typed tables and raw keyed log records."""
