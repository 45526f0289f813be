"""Line deduplication by log templates: lines that recur across unlike documents are dropped.

Lines are parsed down a tree of fixed depth: by their number of words, then by
their first three words, numbers standing for any number. Below a leaf, lines
are one template if they agree in full or, from eight words on, in all but one
field: a quarter of the line's words, in a row and at any place. At least half of
what a template shares must be words without digits; rows of figures are no template.

A template is boilerplate if it recurs in many documents that are unlike. Copies
and near copies of a document count once, however many there are: the text that
only they share is left for document deduplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.near_duplicates import group_near_duplicates
from sitepulse.llm.tables import broadcast_if_small, per_slice, read, stored
from sitepulse.llm.words import Words, find_words, mix, span_hashes

LEADING = 3
FIELD_FROM = 8  # words; a shorter line says too little without some of them
FIELD_SHARE = 4  # a field is one word in so many
LEAST_DOCUMENTS = 10  # that hold boilerplate
LINE_TEMPLATES = "text_hash long, line int, leaf long, templates array<long>"


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number within the row, first word and end of every line with words."""
    breaks = np.flatnonzero(words.data == 10) + 1
    # A line begins with the first word of a row or after a break.
    first = np.unique(np.concatenate([words.first[:-1], np.searchsorted(words.start, breaks)]))
    first = first[first < len(words.start)]
    row = np.searchsorted(words.first, first, "right") - 1
    line = np.searchsorted(breaks, words.start[first], "right") - np.searchsorted(breaks, words.row_start[row], "right")
    return row, line, first, np.append(first[1:], len(words.start))


def _leaves(words: Words, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's leaf; each word's hash, 0 if it has digits; and the number of words without digits before each."""
    digits = words.data - np.uint8(48) < 10
    # Only blanks stand between words, so each part from one word's start to the next tells of that word.
    fixed = ~np.logical_or.reduceat(digits, words.start) if len(words.start) else np.zeros(0, bool)
    hashes = np.where(fixed, words.hash, np.uint64(0))
    leaf = mix(span_hashes(hashes, first, np.minimum(first + LEADING, last)) + (last - first).astype(np.uint64))
    return leaf, hashes, np.concatenate([[0], np.cumsum(fixed)])


def line_leaves(part: pa.RecordBatch) -> pa.RecordBatch:
    """The leaf of every line with words."""
    words = find_words(part.column("text"))
    _, _, first, last = _lines(words)
    return pa.RecordBatch.from_arrays([pa.array(_leaves(words, first, last)[0].view(np.int64))], ["leaf"])


def line_templates(part: pa.RecordBatch) -> pa.RecordBatch:
    """Every line that has templates, with its leaf and all of them: the whole line, and one for each place of a field."""
    words = find_words(part.column("text"))
    row, line, first, last = _lines(words)
    leaf, hashes, fixed = _leaves(words, first, last)
    size = last - first
    field = np.where(size >= FIELD_FROM, size // FIELD_SHARE, 0)
    n = np.where(field > 0, size - LEADING - field + 2, 1)
    of = np.repeat(np.arange(len(first)), n)
    place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    # Place 0 is the whole line, with an empty field at its end.
    begin = np.where(place > 0, first[of] + LEADING + place - 1, last[of])
    end = np.where(place > 0, begin + field[of], last[of])
    words_shared = size[of] - (end - begin)
    enough = 2 * (fixed[last[of]] - fixed[first[of]] - fixed[end] + fixed[begin]) >= words_shared
    of, begin, end = of[enough], begin[enough], end[enough]
    template = mix(leaf[of] ^ mix(span_hashes(hashes, first[of], begin) + mix(span_hashes(hashes, end, last[of]))))
    found = np.bincount(of, minlength=len(first))
    has = found > 0
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(found[has])]).astype(np.int32)),
                                     pa.array(template.view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [part.column("text_hash").take(pa.array(row[has])), pa.array(line[has].astype(np.int32)),
         pa.array(leaf[has].view(np.int64)), lists], ["text_hash", "line", "leaf", "templates"])


def shared_lines(texts: DataFrame, least_documents: int) -> DataFrame:
    """text_hash, line and template for every template that so many different texts hold, near copies included.

    Leaves with fewer lines than that hold no such template, so their lines are left out first.
    """
    leaves = stored(texts.select("text").mapInArrow(per_slice(line_leaves), "leaf long").groupBy("leaf").count()
                    .where(F.col("count") >= least_documents).select("leaf"), "leaves")
    lines = (texts.mapInArrow(per_slice(line_templates), LINE_TEMPLATES)
             .join(broadcast_if_small(leaves, F.lit(8)), "leaf", "left_semi").dropDuplicates(["text_hash", "line"]))
    lines = stored(lines.select("text_hash", "line", "templates"), "lines").select(
        "text_hash", "line", F.explode("templates").alias("template"))
    often = stored(lines.groupBy("template").agg(F.countDistinct("text_hash").alias("texts"))
                   .where(F.col("texts") >= least_documents).select("template"), "templates")
    return stored(lines.join(broadcast_if_small(often, F.lit(8)), "template", "left_semi")
                  .select("text_hash", "line", "template"), "shared-lines")


def recurring_templates(shared: DataFrame, texts: DataFrame, least_documents: int) -> DataFrame:
    """The templates of ``shared`` that at least so many groups of near copies hold.

    The groups are those among the texts that share lines at all.
    """
    holders = stored(shared.select("text_hash").distinct(), "holders")
    groups = group_near_duplicates(texts.join(broadcast_if_small(holders, F.lit(8)), "text_hash", "left_semi")
                                   .select(F.col("text_hash").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("text_hash"), "component_id").distinct()
    return (shared.select("template", "text_hash").distinct().join(groups, "text_hash")
            .groupBy("template").agg(F.countDistinct("component_id").alias("documents"))
            .where(F.col("documents") >= least_documents).select("template"))


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                         count_as: str = "dropped_lines") -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and their number as ``count_as``.

    Every row and every other column stays as it is, but for one that is already
    named ``count_as``, which is replaced. A text that was all boilerplate becomes
    empty, and a null text stays null. Repeated rows get the same result each. Lines
    end at line feeds; lines without words are kept. An empty table gives no rows.

    Documents that lack a line have no say in it: it goes once ``least_documents`` unlike
    ones hold it, however many others there are. Pass more where chance repeats sentences.
    """
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    texts = marked.select("text_hash", "row.text")
    shared = shared_lines(texts, least_documents)
    recurring = stored(recurring_templates(shared, texts, least_documents), "recurring")
    dropped = stored(shared.join(broadcast_if_small(recurring, F.lit(8)), "template", "left_semi")
                     .groupBy("text_hash").agg(F.collect_set("line").alias("found")), "dropped-lines")
    kept = F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("found", i))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return marked.join(broadcast_if_small(dropped, 16 + 4 * F.size("found")), "text_hash", "left").select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != count_as],
        F.coalesce(F.size("found"), F.lit(0)).alias(count_as))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with recurring lines dropped: doc_id, dropped_lines, text."""
    return drop_recurring_lines(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "dropped_lines", "text")
