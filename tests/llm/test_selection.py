"""Resampling, vector links and ranked search against brute force.

All texts and vectors are made up for the tests. The odd rows hold nulls, empty and
blank texts, repeated rows, and columns whose names the operators use themselves.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm import ranking, resampling, vectors

WORDS = [a + b for a in ("ka", "LO", "mi", "né", "su", "日") for b in ("ra", "den", "Vik", "pal", "7", "tin")]
MARKS = [" ", " ", " ", "\n", ", ", " - ", " ", "_"]


def text(rng, n, words=WORDS):
    return "".join(rng.choice(words) + rng.choice(MARKS) for _ in range(n))


def documents(spark, texts):
    """Rows with clashing extra columns, odd texts, a repeated row and one without an id."""
    texts = [*texts, None, "", " \n-"]
    rows = [(i, t, 1.5, 7, b"x", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], 0.0, 0, None, 0)],
                                 "doc_id long, text string, score double, rank int, terms binary, n_words int")


def queries(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "item_id long, text string, doc_id int")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def runs_of(words, longest):
    return [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    return documents(spark, [text(rng, rng.choice([3, 19, 20, 40, 300]), WORDS[rng.randint(0, 20):]) for _ in range(150)])


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(6)
    return queries(spark, [*(text(rng, 12, WORDS[:15]) for _ in range(8)), None, "...", "unheard-of"])


@pytest.mark.parametrize(("longest", "part"), [(1, 1 << 20), (3, 40)])
def test_resampling_equals_brute_force(docs, items, monkeypatch, longest, part):
    monkeypatch.setattr(resampling, "PART_BYTES", part)

    def buckets(rows):
        return Counter(zlib.crc32(run.encode()) % 500 for r in rows for run in runs_of(words_of(r["text"]), longest))

    rows = docs.collect()
    have, want = buckets(rows), buckets(items.collect())
    all_have, all_want, expected, fit = sum(have.values()), sum(want.values()), [], []
    for row in rows:
        runs = runs_of(words_of(row["text"]), longest)
        gains = [math.floor(1000 * math.log((want[b] + 1) * (all_have + 500) / ((have[b] + 1) * (all_want + 500))))
                 for b in (zlib.crc32(run.encode()) % 500 for run in runs)]
        key = f"9:{'' if row['doc_id'] is None else row['doc_id']}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        (fit if len(words_of(row["text"])) >= 20 else expected).append([row["doc_id"], len(runs), weight, score, None])
    fit.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for i in range(len(fit) * 30 // 100):
        fit[i][4] = i + 1
    found = resampling.resample(docs, items, percent=30, longest=longest, seed=9, buckets=500)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(str(list(r)) for r in found.collect()) == sorted(map(str, expected + fit))


def test_resampling_of_empty_tables(docs, items):
    assert resampling.resample(docs.limit(0), items, percent=10).count() == 0
    enough = sum(len(words_of(r["text"])) >= 20 for r in docs.collect())
    assert resampling.resample(docs, items.limit(0), percent=50).where("rank is not null").count() == enough // 2 > 0


def brute_ranking(rows, items, most):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(r["text"])) for r in rows]
    documents, total = sum(map(bool, terms)), sum(map(len, terms))
    df, found = Counter(t for own in terms for t in set(own)), []
    for item in items:
        scores = []
        for row, own in zip(rows, map(Counter, terms), strict=True):
            m = 50 + 50 * own.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(words_of(item["text"])))
            scores += [(-score, math.inf if row["doc_id"] is None else row["doc_id"])] if score else []
        found += [(item["item_id"], i + 1, None if d == math.inf else d, -s)
                  for i, (s, d) in enumerate(sorted(scores)[:most])]
    return found


@pytest.mark.parametrize("limits", [{}, {"CELLS": 600, "FIRST_STEP": 2, "BLOCK_QUERIES": 3}])
def test_ranking_equals_brute_force(docs, items, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    found = ranking.rank_documents(docs, items, most=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_ranking(docs.collect(), items.collect(), 10)
    assert sorted(tuple(r) for r in found.select("item_id", "rank", "score").collect()) == sorted(
        (i, r, s) for i, r, _, s in expected)
    assert sorted(map(str, found.select("item_id", "doc_id").collect())) == sorted(
        f"Row(item_id={i}, doc_id={d})" for i, _, d, _ in expected)


def test_ranking_with_counts_beyond_the_sketch(spark):
    """A term that occurs more often than a sketch can tell still ranks by its full count."""
    docs = spark.createDataFrame([(i, "ka " * n + "lo " * (900 - n)) for i, n in enumerate((200, 300, 600, 899))],
                                 "doc_id long, text string")
    items = queries(spark, ["KA", "lo"])
    found = ranking.rank_documents(docs, items, most=2).orderBy("item_id", "rank")
    assert [tuple(r) for r in found.collect()] == brute_ranking(docs.collect(), items.collect(), 2)


def test_ranking_of_empty_tables(docs, items):
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs.where("text = ''"), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0


def embeddings(spark):
    """Loose vectors, dense and chained clusters in two labels, copies, and odd rows."""
    rng = np.random.default_rng(8)
    loose = rng.standard_normal((60, 12))
    dense = rng.standard_normal(12) + 0.08 * rng.standard_normal((40, 12))
    steps = np.arange(25) * 0.3
    chain = np.stack([np.cos(steps), np.sin(steps), *np.zeros((10, 25))], axis=1)
    rows = [v.tolist() for v in (*loose, *dense, *chain, *dense[:1].repeat(20, 0), 3.0 * loose[0])]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v, i % 2, "x", 1) for i, v in enumerate([*rows, *odd, *odd[-2:]])]
    return spark.createDataFrame([*rows, (900, rows[0][1], None, "x", 1), (901, rows[0][1], None, "x", 1), rows[3]],
                                 "vec_id long, embedding array<float>, label int, node string, size int")


@pytest.mark.parametrize("limits", [{}, {"BLOCK_NODES": 16, "PAIRS": 50}])
def test_vector_links_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(vectors, name, value)
    table = embeddings(spark)
    rows, threshold = table.collect(), 0.93
    good = [r["label"] is not None and bool(r["embedding"]) and None not in r["embedding"]
            and np.isfinite(r["embedding"]).all() and any(r["embedding"]) for r in rows]
    units = [np.array(r["embedding"]) / np.linalg.norm(r["embedding"]) if ok else None for r, ok in zip(rows, good, strict=True)]
    near = [[j for j in range(len(rows)) if i != j and good[i] and good[j] and rows[i]["label"] == rows[j]["label"]
             and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold] for i in range(len(rows))]
    least = [r["vec_id"] for r in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in near[i])]) for i in range(len(rows))]
    expected = sorted((r["vec_id"], len(n), c, r["vec_id"] == c) for r, n, c in zip(rows, near, least, strict=True))
    found = vectors.link_vectors(table, threshold)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_vector_links_of_empty_tables(spark):
    table = embeddings(spark)
    assert vectors.link_vectors(table.limit(0), 0.93).count() == 0
    assert vectors.link_vectors(table.where("label is null"), 0.93).where("kept and n_links = 0").count() == 2
