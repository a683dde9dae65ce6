"""Readers for the rating tables and raw CSV exports, and CSV sinks."""

from tastegraph.sources.tables import (
    read_curated_pairs,
    read_holdout,
    read_rating_lines,
    read_table,
    read_video_ratings,
)

__all__ = [
    "read_curated_pairs",
    "read_holdout",
    "read_rating_lines",
    "read_table",
    "read_video_ratings",
]
