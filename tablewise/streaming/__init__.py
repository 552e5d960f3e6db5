"""Structured Streaming jobs over table folders that grow by new Parquet files.

Every job keeps its progress in a checkpoint below its output folder, so it can be
stopped at any point and started again: already processed files are skipped and no
row is written or counted twice.
"""

from tablewise.streaming.matches import ingest_matches, stream_top_scoring_teams
from tablewise.streaming.words import stream_word_counts

__all__ = ["ingest_matches", "stream_top_scoring_teams", "stream_word_counts"]
