"""Preparing text and vector collections for training: deduplication, scans,
language identification, mixing, sharding, packing and nearest neighbours.

Every operator takes DataFrames and returns DataFrames.  They read only the
columns they name, so further columns never matter; operators that hand whole
documents on carry those columns along unchanged.
"""
