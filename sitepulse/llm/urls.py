"""URL filters: explicit rules first, then a comparison of two character language models.

One model learns the URLs that the rules allow, the other those that they block.
Each predicts a character from up to five before it. A context's estimate leans
on the next shorter context's by a fixed weight, so a context counts as far as
it has been seen: the order varies with the evidence. A URL no rule fits gets the
difference of its two log-likelihoods per character, against a threshold
calibrated on labelled URLs that the compared models had not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import broadcast_if_small, per_slice, read, stored
from sitepulse.llm.words import text_bytes

ORDER = 5
BASE = 257  # a digit for each byte, and 0 for places before the start
WEIGHT = 2.0
FOLDS = 5
SCORE_STEP = 0.01
RATIO_UNIT = float(1 << 32)
# The labels that each model learns from: 2 for allowed, plus 1 for held out. The parts calibrate the threshold.
MODELS = {"blocked": (0, 1), "allowed": (2, 3), "blocked_part": (0,), "allowed_part": (2,)}


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


WEB_RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"),
             Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"),
             Rule("com", "/de/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def url_grams(part: pa.RecordBatch) -> pa.RecordBatch:
    """A row for every character: itself and the five before it as one number, with its URL's other columns.

    The number holds the characters as digits, the last one lowest, so its lowest
    digits are the gram of a shorter context. Digits before the URL's start are 0.
    """
    data, starts = text_bytes(part.column("url"))
    row = np.repeat(np.arange(part.num_rows), np.diff(starts))
    place = np.arange(len(data)) - starts[row]
    symbols = data.astype(np.int64) + 1
    gram = symbols.copy()
    for back in range(1, ORDER + 1):
        gram[back:] += np.where(place[back:] >= back, symbols[:-back], 0) * BASE ** back
    others = ["url_hash", "label", "n"]
    return pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(row)) for c in others), pa.array(gram)],
                                      [*others, "gram"])


def count_grams(grams: DataFrame) -> DataFrame:
    """How often each model has seen each gram; a row for every gram, seen or not."""
    return grams.groupBy("gram").agg(*[
        F.sum(F.when(F.col("label").isin(*labels), F.col("n")).otherwise(0)).alias(m) for m, labels in MODELS.items()])


def gram_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood differences of every gram's last character, above 0 where the allowed URLs' model fits better.

    Each order's chances are joined to the next shorter context's. A context is
    followed, and extended, by at most 256 characters, so no key has more rows.
    """
    shorter = None
    for order in range(ORDER + 1):
        own = counts if order == ORDER else counts.groupBy((F.col("gram") % BASE ** (order + 1)).alias("gram")).agg(
            *[F.sum(m).alias(m) for m in MODELS])
        context = Window.partitionBy(F.expr(f"gram div {BASE}"))
        own = own.select("gram", *MODELS, *[F.sum(m).over(context).alias(f"{m}_context") for m in MODELS])
        if shorter is not None:
            own = own.join(shorter, own["gram"] % BASE ** order == shorter["shorter"])
        chances = [(F.col(m) + WEIGHT * (F.lit(1 / 256) if shorter is None else F.col(f"{m}_chance")))
                   / (F.col(f"{m}_context") + WEIGHT) for m in MODELS]
        shorter = own.select(F.col("gram").alias("shorter"),
                             *[c.alias(f"{m}_chance") for m, c in zip(MODELS, chances, strict=True)])

    def ratio(allowed, blocked):
        # Whole numbers have the same sum in any order.
        return F.round((F.log(f"{allowed}_chance") - F.log(f"{blocked}_chance")) * RATIO_UNIT).cast("long")

    return shorter.select(F.col("shorter").alias("gram"), ratio("allowed", "blocked").alias("ratio"),
                          ratio("allowed_part", "blocked_part").alias("part_ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """url_hash, label, n and the mean ratios per character, by the whole models and by those without held-out URLs.

    ``urls`` has distinct URLs with the same columns: url, url_hash, label and n.
    They are few bytes but give many characters' rows, so all shuffle partitions take part.
    """
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = stored(urls.repartition(tasks, "url_hash").mapInArrow(per_slice(url_grams, "url"), "url_hash long, label int, n long, gram long"),
                   "url-grams")
    ratios = stored(gram_ratios(stored(count_grams(grams), "gram-counts")), "gram-ratios")
    return (grams.join(broadcast_if_small(ratios, F.lit(24)), "gram").groupBy("url_hash", "label", "n")
            .agg((F.sum("ratio") / F.count("*") / RATIO_UNIT).alias("score"),
                 (F.sum("part_ratio") / F.count("*") / RATIO_UNIT).alias("part_score")))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best balances the two errors on (allowed, score, n) rows; 0 without both kinds."""
    bins = (scored.groupBy("allowed", F.floor(F.col("score") / SCORE_STEP).alias("bin"))
            .agg(F.sum("n").alias("pages")).collect())
    at = sorted({r["bin"] for r in bins})
    sizes = np.array([[sum(r["pages"] for r in bins if r["bin"] == b and r["allowed"] == k) for b in at]
                      for k in (0, 1)], float)
    if not at or not sizes.sum(axis=1).all():
        return 0.0
    blocked, allowed = sizes / sizes.sum(axis=1, keepdims=True)
    errors = np.concatenate([[0], np.cumsum(allowed)]) + 1 - np.concatenate([[0], np.cumsum(blocked)])
    best = int(np.argmin(errors))
    # Midway between the last bin below and the first above.
    below, above = at[max(0, best - 1)] + 1, at[min(best, len(at) - 1)]
    return SCORE_STEP * (below + above) / 2


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score.

    The models learn from all URLs that a rule fits; a fifth of them, chosen by
    the URL, calibrates the threshold for models of the rest. Null and empty
    URLs score 0. Repeated rows are judged alike and an empty table gives no
    rows. Columns other than page_id and url are ignored.
    """
    host, path = host_and_path(F.col("url"))
    label = (2 * (F.col("match.verdict") == "allow").cast("int") + (F.crc32("url") % FOLDS == 0).cast("int"))
    urls = (pages.where("url is not null").groupBy("url").agg(F.count("*").alias("n"))
            .withColumn("match", matching_rule(host, path, rules))
            .select("url", F.xxhash64("url").alias("url_hash"), label.alias("label"), "n"))
    scores = stored(score_urls(urls), "url-scores")
    threshold = calibrated_threshold(scores.where("label % 2 = 1").select(
        F.expr("label div 2").alias("allowed"), F.col("part_score").alias("score"), "n"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.xxhash64("url").alias("url_hash")).join(
        broadcast_if_small(scores.select("url_hash", "score"), F.lit(16)), "url_hash", "left")
    match, score = matching_rule(F.col("host"), F.col("path"), rules), F.coalesce("score", F.lit(0.0))
    return judged.select(
        "page_id", "host", "path", match["rule"].alias("rule"),
        F.coalesce(match["verdict"], F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read(spark, folder, "pages"), WEB_RULES)
