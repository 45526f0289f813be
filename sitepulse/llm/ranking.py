"""Ranked lexical search by max-sketches: the best documents for each query, exactly.

The index holds, for every document, its terms with their counts and a sketch: the
terms are hashed to a few hundred coordinates, and each keeps the largest count among
its terms. What a count adds to a score rises with the count, so a sketch gives an
upper bound of the document's score for any query. Bounds of many documents and
queries are one matrix product. A task then takes each query's documents by descending
bound and scores them in full until no bound reaches the least score in its best list.

Terms are known by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import per_slice, read, stored
from sitepulse.llm.words import find_words

COORDINATE_BITS = 9
MANY = 255  # stands for this count and all above it
BLOCK_TERMS = 1 << 15  # of the queries searched for in one pass
BLOCK_QUERIES = 512
CELLS = 4 << 20  # of a matrix in a task
FIRST_STEP = 64  # documents scored before the bounds are looked at again
LAST_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last

TERM_KINDS = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)], np.uint8)
INDEX = "doc_id long, n_terms long, sketch binary, terms binary, counts binary"


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every term of every text, sorted by row and hash."""
    words = find_words(texts, lower=True, kinds=TERM_KINDS)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    order = np.lexsort((words.hash, row))
    row, term = row[order], words.hash[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][:len(row)])
    return row[first], term[first], np.diff(np.append(first, len(row)))


def index_documents(docs: DataFrame) -> DataFrame:
    """The index: for each document its number of terms, its sketch, and its terms and their counts."""
    size = 1 << COORDINATE_BITS

    def index(part: pa.RecordBatch) -> pa.RecordBatch:
        row, term, count = term_counts(part.column("text"))
        sketch = np.zeros(part.num_rows * size, np.uint8)
        place = row * size + (term >> np.uint64(64 - COORDINATE_BITS)).astype(np.int64)
        np.maximum.at(sketch, place, np.minimum(count, MANY).astype(np.uint8))
        cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
        total = np.concatenate([[0], np.cumsum(count)])[cuts]
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(total)),
             pa.array([s.tobytes() for s in sketch.reshape(-1, size)], pa.binary()),
             pa.array([term[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([count[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary())],
            ["doc_id", "n_terms", "sketch", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_slice(index), INDEX)


def query_blocks(queries: DataFrame, key: str):
    """Lists of (key, term hashes), each of bounded size; rows with one key are one query."""
    def terms(part: pa.RecordBatch) -> pa.RecordBatch:
        row, term, _ = term_counts(part.column("text"))
        return pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row)), pa.array(term.view(np.int64))],
                                          [key, "term"])

    kind = queries.schema[key].dataType.simpleString()
    found = stored(queries.select(key, "text").mapInArrow(per_slice(terms), f"`{key}` {kind}, term long")
                   .groupBy(key).agg(F.collect_set("term").alias("terms")), "queries")
    block, total = [], 0
    for row in found.toLocalIterator():
        if block and (total + len(row["terms"]) > BLOCK_TERMS or len(block) == BLOCK_QUERIES):
            yield block
            block, total = [], 0
        block.append((row[key], np.array(row["terms"], np.int64).view(np.uint64)))
        total += len(row["terms"])
    if block:
        yield block


def joined(column: pa.Array, kind) -> np.ndarray:
    """The numbers of all rows of a binary column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def known_terms(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms are in the sorted vocabulary, and where there."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    held = np.flatnonzero(vocabulary[at] == terms)
    return held, at[held]


def document_frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches):
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            _, at = known_terms(joined(batch.column("terms"), np.uint64), vocabulary)
            totals += np.bincount(at, minlength=len(vocabulary))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "documents"])

    found = np.zeros(len(vocabulary), np.int64)
    for row in (index.select("terms").mapInArrow(count, "term long, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        found[row["term"]] = row["documents"]
    return found


def impact(count, length):
    """What a term adds to a score per unit of its weight: rises with its count, falls with the document's length."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


class BestLists:
    """The highest-scoring documents of each query, equal scores by ascending id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores = [np.zeros(0, np.int64) for _ in range(queries)]
        self.ids = [np.zeros(0, np.int64) for _ in range(queries)]

    def least(self, query: int) -> int:
        """The score that a document has to reach."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.most else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(query)
        scores = np.append(self.scores[query], scores[good])
        ids = np.append(self.ids[query], ids[good])
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores[query], self.ids[query] = scores[order], ids[order]


class Search:
    """A block of queries with the corpus figures that scores depend on."""

    def __init__(self, queries: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray,
                 documents: int, all_terms: int):
        self.vocabulary, self.weights, self.documents, self.all_terms = vocabulary, weights, documents, all_terms
        self.places = [np.searchsorted(vocabulary, terms) for terms in queries]
        coordinate = (vocabulary >> np.uint64(64 - COORDINATE_BITS)).astype(np.int64)
        self.lookup = np.zeros((1 << COORDINATE_BITS, len(queries)))
        for query, places in enumerate(self.places):
            np.add.at(self.lookup[:, query], coordinate[places], weights[places])

    def upper_bounds(self, sketches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each document and query, a number that the score does not exceed."""
        largest = np.where(sketches == MANY, 1e6, 1e9 * sketches / (1000.0 * sketches + 20.0 * lengths[:, None]))
        return largest @ self.lookup * (1 + 1e-9)

    def add_documents(self, part: pa.RecordBatch, best: BestLists) -> None:
        ids = part.column("doc_id").fill_null(LAST_ID).to_numpy()
        lengths = 50 + 50 * part.column("n_terms").to_numpy() * self.documents // self.all_terms
        bounds = self.upper_bounds(joined(part.column("sketch"), np.uint8).reshape(len(ids), -1), lengths)
        terms = part.column("terms").to_pylist()
        row = np.repeat(np.arange(len(ids)), [len(t) // 8 for t in terms])
        held, at = known_terms(np.frombuffer(b"".join(terms), np.uint64), self.vocabulary)
        impacts = np.zeros((len(ids), len(self.vocabulary)), np.int32)
        count = joined(part.column("counts"), np.uint32)[held].astype(np.int64)
        impacts[row[held], at] = impact(count, lengths[row[held]])
        for query, places in enumerate(self.places):
            bound = bounds[:, query]
            hopeful = np.flatnonzero(bound >= best.least(query))
            hopeful, step = hopeful[np.argsort(-bound[hopeful])], FIRST_STEP
            while len(hopeful) and bound[hopeful[0]] >= best.least(query):
                now, hopeful, step = hopeful[:step], hopeful[step:], 2 * step
                best.add(query, impacts[np.ix_(now, places)] @ self.weights[places], ids[now])


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", most: int = 50) -> DataFrame:
    """The ``most`` highest-scoring documents of each query: its key, rank, doc_id and score.

    A term weighs more the fewer documents hold it; its count in a document counts
    for less the longer the document is. Documents that share no term with a query,
    null and empty ones among them, are not ranked. Equal scores rank by doc_id, a
    null one last. Repeated rows each take a rank. Queries with one key are one
    query; one without terms has no rows, and neither has an empty table. Columns
    other than the ids and texts are ignored.
    """
    spark = docs.sparkSession
    index = stored(index_documents(docs), "index")
    documents, all_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    kind = queries.schema[key].dataType
    found = spark.createDataFrame([], f"`{key}` {kind.simpleString()}, doc_id long, score long")
    for block in query_blocks(queries, key) if documents else ():
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                            for df in document_frequencies(index, vocabulary).tolist()], np.int64)
        search = spark.sparkContext.broadcast(
            Search([terms for _, terms in block], vocabulary, weights, documents, all_terms))
        keys = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                     f"query int, `{key}` {kind.simpleString()}")
        found = found.union(index.mapInArrow(best_of_task(search, most), "query int, doc_id long, score long")
                            .join(F.broadcast(keys), "query").select(key, "doc_id", "score"))
    order = Window.partitionBy(key).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(key, "rank", "doc_id", "score"))


def best_of_task(search, most: int):
    """A ``mapInArrow`` function from index rows to each query's best documents among them."""
    def run(batches):
        queries = search.value
        best = BestLists(len(queries.places), most)
        rows = max(1, CELLS // max(len(queries.vocabulary), 1 << COORDINATE_BITS))
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                queries.add_documents(batch.slice(begin, rows), best)
        query = np.repeat(np.arange(len(best.ids)), [len(ids) for ids in best.ids])
        ids = np.concatenate(best.ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(ids, mask=ids == LAST_ID), pa.array(np.concatenate(best.scores))],
            ["query", "doc_id", "score"])
    return run


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
