"""Packing of documents into training sequences by fitted length patterns.

The pieces' lengths form a histogram with one bin per length, however many
documents there are. Patterns of up to three lengths that fill a sequence
exactly are enumerated, and non-negative least squares fits how often each is
repeated. Rounded repeats are laid out first. What the histogram still holds is
packed best fit, longest first, again by counts. The result is a plan of a few
thousand rows that says which ranks of each length go where; every piece then
looks up its own place. No step sorts or gathers the documents themselves.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import read, stored
from sitepulse.llm.tokens import tokenizer_file, with_encoder

FIT_STEPS = 300
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, task_rank long")


def fill_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill ``size`` exactly with one to three of ``lengths``: rows of lengths, 0 for none."""
    present = np.zeros(size + 1, bool)
    present[lengths] = present[0] = True
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    rows = np.stack([first[fits], second[fits], third[fits]], axis=1)
    return rows[present[rows].all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative least squares of pattern repeats against the length histogram.

    Multiplicative updates keep every repeat non-negative and never raise the error.
    """
    target = counts.astype(float)
    target[0] = 0
    used = patterns > 0

    def lengths_of(repeats):
        total = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        total[0] = 0
        return total

    def patterns_of(values):
        return (values[patterns] * used).sum(axis=1)

    wanted = patterns_of(target)
    repeats = np.full(len(patterns), target.sum() / max(1, used.sum()))
    for _ in range(steps):
        repeats *= wanted / np.maximum(patterns_of(lengths_of(repeats)), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) that use up the histogram exactly."""
    left, plan = counts.astype(np.int64).copy(), []
    left[0] = 0
    patterns = fill_patterns(np.flatnonzero(left), size)
    if len(patterns):
        repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            pattern = tuple(int(n) for n in patterns[i] if n)
            times = min(int(repeats[i]), *(int(left[n]) // pattern.count(n) for n in pattern))
            if times:
                plan.append((pattern, times))
                for n in pattern:
                    left[n] -= times
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: equal sequences are kept as one entry."""
    by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            space = next((s for s in range(length, size) if by_space[s]), size)
            if by_space[space]:
                pattern, times = by_space[space].pop()
                fit = max(1, min(count // times, space // length))
            else:
                pattern, fit = (), min(count, size // length)
                times = count // fit
            used = min(times, count // fit)
            if used < times:
                by_space[space].append((pattern, times - used))
            by_space[space - fit * length].append((pattern + (length,) * fit, used))
            count -= used * fit
    return [entry for entries in by_space.values() for entry in entries]


def places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For every length and rank range: (length, first rank, first sequence, offset), sorted."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def cut_pieces(docs: DataFrame, spec: str, size: int, end_id: int) -> DataFrame:
    """Tokenise every document, add ``end_id`` and cut it into pieces of at most ``size`` tokens.

    All pieces but a document's first are full. ``task_rank`` numbers the pieces
    of one length within a task, so that ranks over all tasks need no sort.
    """
    def cut(encoder, part: pa.RecordBatch) -> pa.RecordBatch:
        # The counts start anew with each task: its first part finds no entry.
        context = TaskContext.get()
        if encoder.__dict__.get("task") != context.taskAttemptId():
            encoder.task, encoder.seen = context.taskAttemptId(), np.zeros(size + 1, np.int64)
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
            ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
            start = 0
            for piece, end in enumerate(range((len(ids) - 1) % size + 1, len(ids) + 1, size)):
                rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]),
                             context.partitionId(), int(encoder.seen[end - start])))
                encoder.seen[end - start] += 1
                start = end
        columns = zip(*rows, strict=True) if rows else [()] * 7
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])

    return docs.select("doc_id", "text").mapInArrow(with_encoder(docs.sparkSession, spec, cut), PIECES)


def pack_documents(docs: DataFrame, spec: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Offsets within a sequence have no gaps. A null or empty text is the end token
    alone. Repeated rows are packed one by one; an empty table gives no rows.
    Columns other than doc_id and text are ignored.
    """
    pieces = stored(cut_pieces(docs, spec, size, end_id), "pieces")
    per_task = pieces.groupBy("length", "task").count()
    histogram = np.zeros(size + 1, np.int64)
    for length, count in per_task.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    before = per_task.select(
        "length", "task", (F.sum("count").over(Window.partitionBy("length").orderBy("task"))
                           - F.col("count")).alias("before"))
    ranked = pieces.join(before, ["length", "task"])
    lengths, ranks, sequences, offsets = places(plan_sequences(histogram, size))
    first = np.searchsorted(lengths, np.arange(size + 2))

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("before").to_numpy() + batch.column("task_rank").to_numpy()
            slot = np.empty(len(rank), np.int64)
            for n in np.unique(length):
                here = length == n
                slot[here] = first[n] + np.searchsorted(ranks[first[n]:first[n + 1]], rank[here], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequences[slot] + rank - ranks[slot]), pa.array(offsets[slot])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file())
