"""Changelog, binding and join operators over DataFrames."""
