"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word (a run of letters and digits, or of other signs) has a fixed random
index vector. A word's own vector is the sum of the index vectors of its
neighbours in the sample, so words used alike have like vectors. A document is
described by the mean of its words' vectors and by how often its words repeat. A two-layer network in numpy learns the label from that, and a
temperature fitted on documents it did not train on turns its output into a
probability.

The sample of labelled rows is bounded (``SAMPLE_DOCS``), and so are the word
table and the network; scoring reads every document whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.tables import per_slice, read, slices, stored
from sitepulse.llm.words import Words, find_words

SAMPLE_DOCS = 20_000
SAMPLE_TASKS = 8
WORD_SLOTS, SIZE = 1 << 14, 48
NEIGHBOURS = 2
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 200, 256, 2e-3, 1e-3
KEEP_FROM = 0.3
FOLDS = 5

# Kinds of bytes: 0 blank, 1 letters, digits and all beyond ASCII, 2 other signs.
KINDS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Word vectors, feature scaling, network weights and temperature."""

    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _words_and_slots(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = find_words(texts, lower=True, kinds=KINDS)
    return words, (words.hash % np.uint64(WORD_SLOTS)).astype(np.int64)


def index_vectors() -> np.ndarray:
    """The fixed sparse vectors of -1, 0 and 1 that stand for words as neighbours."""
    return np.random.default_rng(11).choice([-1, 0, 0, 0, 1], (WORD_SLOTS, SIZE)).astype(np.float32)


def add_neighbours(table: np.ndarray, texts: pa.Array) -> None:
    """Add to each word's vector the index vectors of its neighbours in the same text."""
    words, slots = _words_and_slots(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    index = index_vectors()
    for distance in range(1, NEIGHBOURS + 1):
        same = row[distance:] == row[:-distance]
        left, right = slots[:-distance][same], slots[distance:][same]
        pairs, counts = np.unique(np.concatenate([left * WORD_SLOTS + right, right * WORD_SLOTS + left]),
                                  return_counts=True)
        for at in range(0, len(pairs), 1 << 16):
            word, neighbour = np.divmod(pairs[at:at + (1 << 16)], WORD_SLOTS)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            table[word[starts]] += np.add.reduceat(
                index[neighbour] * counts[at:at + (1 << 16), None], starts)


def learn_words(sample: DataFrame) -> np.ndarray:
    """Word vectors of length 1 from a bounded sample's texts, summed over few tasks."""
    def learn(batches):
        table = np.zeros((WORD_SLOTS, SIZE), np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                add_neighbours(table, part.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], ["sums"])

    table = np.zeros((WORD_SLOTS, SIZE), np.float32)
    for row in sample.select("text").mapInArrow(learn, "sums binary").toLocalIterator():
        table += np.frombuffer(row["sums"], np.float32).reshape(table.shape)
    return table / np.maximum(1e-6, np.linalg.norm(table, axis=1, keepdims=True))


def describe(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean of its word vectors, how often its words recur
    at all and right after themselves, its share of signs, and its length."""
    words, slots = _words_and_slots(texts)
    out = np.zeros((len(texts), SIZE + 4), np.float32)
    for i in range(len(texts)):
        own = slots[words.row(i)]
        if len(own):
            used, counts = np.unique(own, return_counts=True)
            share = (counts / len(own)).astype(np.float32)
            signs = KINDS[words.data[words.start[words.row(i)]]] == 2
            out[i] = np.concatenate([share @ vectors[used],
                                     [np.sqrt(share @ share), (own[1:] == own[:-1]).sum() / len(own),
                                      signs.mean(), np.log1p(len(own)) / 10]])
    return out


def _forward(features: np.ndarray, layers) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(0, features @ w1 + b1)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def train_network(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two layers trained with Adam on the logistic loss."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            x, y = features[order[at:at + BATCH]], labels[order[at:at + BATCH]]
            hidden, logits = _forward(x, layers)
            error = (_chance(logits) - y)[:, None] / len(y)
            back = error @ layers[2].T * (hidden > 0)
            step += 1
            for i, slope in enumerate((x.T @ back + DECAY * layers[0], back.sum(0),
                                       hidden.T @ error + DECAY * layers[2], error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] = layers[i] - RATE * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the smallest logistic loss on unseen documents."""
    choices = np.geomspace(0.25, 16, 49)
    losses = [-np.log(np.maximum(1e-9, np.where(labels > 0, p := _chance(logits / t), 1 - p))).mean()
              for t in choices]
    return float(choices[int(np.argmin(losses))])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model | None:
    """Learn from at most about ``sample_docs`` labelled documents outside the held-out fold.

    Returns None when there is no document of either label to learn from.
    """
    open_labels = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    share = sample_docs / max(1, open_labels.count())
    chosen = open_labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
                    .repartition(SAMPLE_TASKS), "quality-sample")
    vectors = learn_words(sample)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = describe(part.column("text"), shared.value)
        return pa.RecordBatch.from_arrays(
            [part.column("quality").cast(pa.int32()), part.column("doc_id"), pa.array([r.tobytes() for r in rows], pa.binary())],
            ["quality", "doc_id", "features"])

    rows = sample.mapInArrow(per_slice(features), "quality int, doc_id long, features binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    known = rows["quality"].to_numpy().astype(float)
    if len(set(known)) < 2:
        return None
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(known), -1)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / scale
    unseen = np.arange(len(known)) % 5 == 0
    layers = train_network(x[~unseen], known[~unseen])
    return Model(vectors, mean, scale, layers, fit_temperature(_forward(x[unseen], layers)[1], known[unseen]))


def held_out(doc_id):
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.3).

    Labels, language, source and id are no inputs of a score. Null and empty
    texts get the score of a text without words. Without labels of both kinds
    every score is 0.5. Repeated rows score alike; an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(tuple(train(docs, labels) or ()))

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.full(part.num_rows, 0.5)
        if model.value:
            known = Model(*model.value)
            x = (describe(part.column("text"), known.words) - known.mean) / known.scale
            scores = _chance(_forward(x, known.layers)[1] / known.temperature)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(per_slice(score), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
