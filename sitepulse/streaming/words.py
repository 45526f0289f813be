"""The word-count job: words per 5-second window of arrival time, on a stream of lines.

Every line counts, however late it comes, so the counts of all windows stay in the
query's state. With a ``delay``, a watermark on the arrival clock lets Spark drop the
state of finished windows. The delay is then the longest time that one source may lag
behind another; the job fails if lines lag further. Results are emitted in update mode,
so a window's count is refreshed as lines arrive; the newest update of each (window,
word) is its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.sinks.console import print_rows as print_lines
from sitepulse.functions.text import split_single_spaces
from sitepulse.functions.timefmt import duration_us, interval_literal
from sitepulse.sinks.batches import write_batch
from sitepulse.streaming.guards import start_complete


def word_counts_stream(lines: DataFrame, width: str = "5 seconds", clock: str = "received_at",
                       text_col: str = "line_text", delay: str | None = None) -> DataFrame:
    width_lit = interval_literal(duration_us(width))
    words = ((lines.withWatermark(clock, delay) if delay else lines)
             .select(F.window(clock, width_lit).alias("window"),
                     F.explode(split_single_spaces(F.col(text_col))).alias("word")))
    counts = words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "word", "count")


def start_word_count(lines: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                     print_rows: bool = False, name: str | None = None,
                     delay: str | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if print_rows:
            print_lines(batch)
        write_batch(batch, root, batch_id)

    writer = (word_counts_stream(lines, delay=delay).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_complete(writer, handle)
