"""Importance resampling: draw the documents whose words resemble those of target texts.

Documents and targets are counted as hashed runs of words. A bucket's gain is the
logarithm of how much likelier the targets are to fill it than the documents; a
document's weight is the mean gain of its runs. Adding Gumbel noise to the weights and
taking the highest sums draws without replacement, in proportion to the weights'
exponentials.

Texts stay UTF-8 bytes: a table of 256 bytes lower-cases A-Z and blanks everything
that is neither a letter, a digit nor part of a longer character.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.tables import per_slice, read, stored
from sitepulse.operators.students import number_rows

BUCKETS = 10_000
LEAST_WORDS = 20
PART_BYTES = 1 << 20  # of a long text, split at once
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))
COUNTED = "doc_id long, n_words long, n_features long, weight long, noise long"


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, part by part; parts end between words."""
    text, begin = text.translate(WORD_BYTES), 0
    while begin < len(text):
        end = text.find(b" ", begin + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def count_runs(text: bytes, longest: int) -> tuple[int, Counter]:
    """The number of words, and how often each hash of 1 to ``longest`` consecutive words occurs.

    The hash of a run is the seed for the run that is one word longer.
    """
    n_words, counts, carried = 0, Counter(), []
    for words in word_parts(text):
        n_words += len(words)
        words = carried + words
        seeds = [crc32(word) for word in words]
        counts.update(seeds[len(carried):])
        for length in range(2, longest + 1):
            seeds = [crc32(word, crc32(b" ", seed)) for seed, word in zip(seeds, words[length - 1:], strict=False)]
            counts.update(seeds[max(0, len(carried) - length + 1):])
        carried = words[max(0, len(words) - longest + 1):] if longest > 1 else []
    return n_words, counts


def in_buckets(counts: Counter, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and number of every hash."""
    n = len(counts)
    return np.fromiter(counts.keys(), np.int64, n) % buckets, np.fromiter(counts.values(), np.int64, n)


def bucket_totals(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; a task sends one row a bucket."""
    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                bucket, times = in_buckets(count_runs(text.as_py() or b"", longest)[1], buckets)
                np.add.at(totals, bucket, times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], ["bucket", "runs"])

    totals = np.zeros(buckets, np.int64)
    for row in (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, runs long")
                .groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()):
        totals[row["bucket"]] = row["runs"]
    return totals


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """1,000 times the logarithm of each bucket's share in the targets over that in the documents, floored."""
    buckets, all_documents, all_targets = len(documents), float(documents.sum()), float(targets.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_documents + buckets)
                                                / ((s + 1.0) * (all_targets + buckets))))
                     for s, t in zip(documents.tolist(), targets.tolist(), strict=True)], np.int64)


def gumbel_noise(seed: int, doc_id: int | None) -> int:
    """1,000 times a Gumbel variate that depends on the seed and the id alone, floored; a null id counts as empty."""
    key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    uniform = (int(hashlib.sha256(key).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(uniform)))


def resample(docs: DataFrame, targets: DataFrame, percent: int, longest: int = 1, seed: int = 0,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null where it was not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, the highest scores first and equal ones by doc_id. A null or empty
    text has no features and weighs 0. Repeated rows have equal scores and a rank
    each. An empty table gives no rows, and without target texts the words that are
    rare in the documents weigh most. Columns other than doc_id and text are ignored.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_totals(docs, longest, buckets), bucket_totals(targets, longest, buckets)))

    def weigh(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
            n_words, counts = count_runs(text.as_py() or b"", longest)
            bucket, times = in_buckets(counts, buckets)
            n = int(times.sum())
            weight = int((gains.value[bucket] * times).sum()) // n if n else 0
            rows.append((doc_id, n_words, n, weight, gumbel_noise(seed, doc_id)))
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                                          ["doc_id", "n_words", "n_features", "weight", "noise"])

    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(per_slice(weigh), COUNTED)
                    .withColumn("score", F.col("weight") + F.col("noise")), "scored")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = number_rows(scored.where(enough), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .union(scored.where(~enough).select(*columns, F.lit(None).cast("long"))))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark's words."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=10, seed=2024)
