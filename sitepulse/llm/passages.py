"""Substring deduplication: words in passages that occur more than once are removed.

A passage counts from 35 words on. Repeats are found with suffix automata over
shards of reference text. In an automaton that text is added to word by word,
the suffix link of the newest state tells how long a piece ending there has been
seen before, and where: the matching statistics of the text against all of its
shard. Where that length reaches 35, both places belong to a repeated passage.

Only text that can repeat becomes reference text, and it is dealt to shards so
that equal windows of 35 words always meet. Each window is filed under the least
hash of its 16-word runs, its anchor; consecutive windows with one anchor are a
segment. A segment whose anchor occurs just once has no repeat. Equal segments are
sent once, with their number. Documents are not compared with every shard, as a
broadcast of all automata would: that work would grow with the square of the
corpus.

An anchor with more different segments than an automaton should hold, such as the
end of a passage that very many documents quote, is settled by counting hashes of
its windows instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.tables import broadcast_if_small, per_slice, read, stored
from sitepulse.llm.words import find_words, run_hashes, span_hashes

WINDOW, RUN = 35, 16
RUNS = WINDOW - RUN + 1  # in a window
SHARD_WORDS = 60_000
MOST_SEGMENTS = 4096  # of one anchor in an automaton


def _least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` consecutive values, by doubling."""
    out, width = values, 1
    while width * 2 <= count:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    return np.minimum(out[:len(out) - (count - width)], out[count - width:]) if count > width else out


def find_segments(part: pa.RecordBatch) -> pa.RecordBatch:
    """Segments of every text: document, first window, number of windows, whether a run recurs
    within, anchor and a hash of the words."""
    words = find_words(part.column("text"))
    documents = part.column("document")
    if len(words.hash) >= WINDOW:
        runs = run_hashes(words.hash, RUN)
        anchors = _least_of_next(runs, RUNS)
        recurs = np.zeros(len(runs) + 1, np.int64)
        for distance in range(1, min(2 * RUNS, len(runs))):
            recurs[1:-distance] += runs[distance:] == runs[:-distance]
        recurs = np.cumsum(recurs)
        row = np.repeat(np.arange(part.num_rows), np.diff(words.first))
        row = np.where(row[:len(anchors)] == row[WINDOW - 1:], row[:len(anchors)], -1)
        starts = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])])
        ends = np.append(starts[1:], len(anchors))
        starts, ends = starts[row[starts] >= 0], ends[row[starts] >= 0]
    else:
        anchors, row, starts, ends, recurs = words.hash, words.first, *[np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays(
        [documents.take(pa.array(row[starts])), pa.array((starts - words.first[row[starts]]).astype(np.int32)),
         pa.array((ends - starts).astype(np.int32)),
         pa.array((ends - starts > RUNS) | (recurs[ends + RUNS - 1] > recurs[starts])), pa.array(anchors[starts].view(np.int64)),
         pa.array(span_hashes(words.hash, starts, ends + WINDOW - 1).view(np.int64))],
        ["document", "start", "windows", "recurs", "anchor", "segment"])


class SuffixAutomaton:
    """A suffix automaton over words that reports, as it grows, what it has seen before."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first_end = [-1], [0], [-1]
        self.last, self.size = 0, 0

    def add(self, word: int) -> tuple[int, int]:
        """Append a word: the length of the longest piece ending here that ended somewhere before, and where."""
        following, link, length = self.next, self.link, self.length
        state = len(length)
        following.append({})
        length.append(length[self.last] + 1)
        self.first_end.append(self.size)
        at = self.last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            target = following[at][word]
            if length[at] + 1 == length[target]:
                link.append(target)
            else:
                clone = len(length)
                link.append(clone)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                self.first_end.append(self.first_end[target])
                link[target] = clone
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = clone
                    at = link[at]
        self.last = state
        self.size += 1
        seen = link[state]
        return length[seen], self.first_end[seen]

    def part(self) -> None:
        """End a text: nothing matches across this place."""
        self.last = 0


def repeated_windows(segments: list[np.ndarray]) -> list[np.ndarray]:
    """For each segment, which of its windows also start elsewhere in the segments."""
    automaton, places = SuffixAutomaton(), []
    marks = np.zeros(sum(map(len, segments)), bool)
    for words in segments:
        places.append(automaton.size)
        for word in words.tolist():
            length, earlier = automaton.add(word)
            if length >= WINDOW:
                marks[automaton.size - WINDOW] = marks[earlier - WINDOW + 1] = True
        automaton.part()
    return [marks[at:at + len(words) - WINDOW + 1] for at, words in zip(places, segments, strict=True)]


def _runs(marks: np.ndarray) -> list[int]:
    """Ends of the runs of marked places: from, to, from, to ..."""
    return np.flatnonzero(np.diff(np.r_[False, marks, False])).tolist()


MARKS = "anchor long, segment long, runs array<int>"


def _shards(batches):
    """Marks of every segment, an automaton for about ``SHARD_WORDS`` words; input is sorted by anchor."""
    def marked():
        found = repeated_windows([words for *_, words in shard])
        rows = [(anchor, segment, [0, len(words) - WINDOW + 1] if count > 1 else _runs(marks))
                for (anchor, segment, count, words), marks in zip(shard, found, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.list_(pa.int32())),
                                            strict=True)], ["anchor", "segment", "runs"])

    shard, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > SHARD_WORDS and row["anchor"] != shard[-1][0]:
                yield marked()
                shard, size = [], 0
            words = np.frombuffer(row["words"], np.uint64)
            shard.append((row["anchor"], row["segment"], row["count"], words))
            size += len(words)
    if shard:
        yield marked()


def _segment_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of the wanted segments, each read from one document that holds it."""
    per_document = stored(wanted.groupBy("place.document").agg(
        F.collect_list(F.struct("anchor", "segment", "count", "place.start", "place.windows")).alias("segments")),
        "wanted-segments")
    docs = docs.join(broadcast_if_small(per_document, 40 * F.size("segments")), "document")

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words, rows = find_words(part.column("text")), []
        for first, segments in zip(words.first[:-1], part.column("segments").to_pylist(), strict=True):
            rows += [(s["anchor"], s["segment"], s["count"], words.hash[
                first + s["start"]:first + s["start"] + s["windows"] + WINDOW - 1].tobytes()) for s in segments]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["anchor", "segment", "count", "words"])

    return docs.mapInArrow(per_slice(cut), "anchor long, segment long, count long, words binary")


def _counted_windows(segments: DataFrame) -> DataFrame:
    """Marks for anchors with too many segments, from the number of equal windows."""
    def windows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = run_hashes(np.frombuffer(row["words"], np.uint64), WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), row["anchor"])), pa.array(np.full(len(found), row["segment"])),
                     pa.array(np.full(len(found), row["count"])), pa.array(np.arange(len(found), dtype=np.int32)),
                     pa.array(found.view(np.int64))], ["anchor", "segment", "count", "at", "window"])

    rows = segments.mapInArrow(windows, "anchor long, segment long, count long, at int, window long")
    repeated = rows.groupBy("window").agg(F.sum("count").alias("n")).where("n > 1").select("window")
    return rows.join(repeated, "window", "left_semi").groupBy("anchor", "segment").agg(
        F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + 1))).alias("runs"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(document, spans) for (document, text) rows: the word ranges of all repeated windows, as from, to, from, to."""
    places = docs.mapInArrow(per_slice(find_segments),
                             "document long, start int, windows int, recurs boolean, anchor long, segment long")
    recurring = (places.groupBy("anchor").agg(F.count("*").alias("n"), F.max("recurs").alias("recurs"))
                 .where("n > 1 or recurs").select("anchor"))
    places = stored(places.drop("recurs").join(recurring, "anchor"), "segments")
    different = places.groupBy("anchor", "segment").agg(
        F.count("*").alias("count"), F.min(F.struct("document", "start", "windows")).alias("place"))
    kinds = different.groupBy("anchor").agg(F.count("*").alias("kinds"))
    different = stored(different.join(kinds, "anchor"), "different-segments")
    whole = (F.col("kinds") == 1) & (F.col("count") > 1)
    copies = different.where(whole).select("anchor", "segment", F.array(F.lit(0), "place.windows").alias("runs"))
    texts = stored(_segment_words(docs, different.where(~whole)).dropDuplicates(["anchor", "segment"])
                   .join(different.select("anchor", "kinds").distinct(), "anchor"), "segment-words")
    sharded = (texts.where(F.col("kinds") <= MOST_SEGMENTS).drop("kinds").repartition("anchor")
               .sortWithinPartitions("anchor", "segment").mapInArrow(_shards, MARKS))
    counted = _counted_windows(texts.where(F.col("kinds") > MOST_SEGMENTS).drop("kinds"))
    marks = copies.union(sharded).union(counted).where(F.size("runs") > 0)
    # A run of windows covers its words and those of its last window.
    spans = F.transform("runs", lambda at, i: at + F.col("start") + F.when(i % 2 == 1, WINDOW - 1).otherwise(0))
    return (places.join(marks, ["anchor", "segment"]).select("document", spans.alias("spans"))
            .groupBy("document").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and the kept text (words joined by one space).

    A word goes if one of the 35-word windows over it also starts anywhere else,
    in the same document or another; all copies go. Null and empty texts have no
    words. Repeated rows are documents like others, so all their windows repeat.
    An empty table gives no rows; columns other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "document", F.xxhash64("doc_id", "text"))
    spans = stored(repeated_passages(docs.select("document", "text")), "spans")
    docs = docs.join(broadcast_if_small(spans, 8 + 4 * F.size("spans")), "document", "left")

    def remove(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
            words = kept = text.encode().split()
            if spans:
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, spans[::2], 1)
                np.add.at(steps, spans[1::2], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            left = b" ".join(kept)
            rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return docs.select("doc_id", "text", "spans").mapInArrow(
        per_slice(remove), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that repeat anywhere."""
    return remove_repeated_passages(read(spark, folder, "documents")).drop("kept")
