"""Tokens of text lines and word counts per tumbling window of arrival time.

Counting is a plain ``groupBy(window, word).count()``: the count is combined
map-side, so even the most frequent word crosses the shuffle as one partial
count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.text import split_single_spaces
from sitepulse.functions.timefmt import duration_us, shift, window_start


def line_tokens(lines: DataFrame, text_col: str = "line_text", id_col: str = "line_id") -> DataFrame:
    """One row per token: line id, 1-based position, token."""
    return lines.select(
        id_col, F.posexplode(split_single_spaces(F.col(text_col))).alias("pos", "token")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("position"), "token")


def windowed_word_counts(lines: DataFrame, width: str | int = "5 seconds",
                         time_col: str = "received_at", text_col: str = "line_text") -> DataFrame:
    """Count of each word per epoch-aligned tumbling window of ``time_col``."""
    width_us = duration_us(width)
    words = lines.select(
        window_start(F.col(time_col), width_us).alias("window_start"),
        F.explode(split_single_spaces(F.col(text_col))).alias("word"))
    return (words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
            .select("window_start", shift(F.col("window_start"), width_us).alias("window_end"),
                    "word", "count"))
