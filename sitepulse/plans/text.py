"""Named batch queries over received text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import words
from sitepulse.sources.tables import read_text_lines

WORD_WINDOW = "5 seconds"


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per single-space token of each received line."""
    return words.line_tokens(read_text_lines(spark, base_dir))


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second window of arrival time, computed as one batch."""
    return words.windowed_word_counts(read_text_lines(spark, base_dir), WORD_WINDOW)
