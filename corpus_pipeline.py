"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame: all but the last
return documents in the columns they came in. ``run`` writes every stage's result
to shared storage and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.decontaminate import SHORT_LETTERS, find_items
from sitepulse.llm.lines import drop_recurring_lines
from sitepulse.llm.near_duplicates import group_near_duplicates
from sitepulse.llm.packing import pack_documents
from sitepulse.llm.quality import score_quality
from sitepulse.llm.tables import broadcast_if_small, read, stored
from sitepulse.llm.tokens import tokenizer_file


def without(docs: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The documents whose hash of ``columns`` is not in a stored table with one column of keys."""
    name = keys.columns[0]
    gone = F.xxhash64(*[docs[c] for c in columns]) == keys[name]
    return docs.join(broadcast_if_small(keys, F.lit(8)), gone, "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are judged as texts without words. Repeated rows share
    their fate, and so do rows without doc_id that have one text. An empty table
    gives no rows.
    """
    named = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    scored = score_quality(named, read(spark, folder, "labels"))
    rejected = broadcast_if_small(stored(scored.where("predicted = 0").select("doc_id").distinct(), "rejected"), F.lit(8))
    return docs.join(rejected, F.coalesce(docs["doc_id"], F.xxhash64(docs["text"])) == rejected["doc_id"], "left_anti")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across unlike documents; every document stays.

    ``n_chars`` is counted again where a text has changed. Null texts stay null, and
    repeated rows change alike. An empty table gives no rows.
    """
    count = next(name for i in range(len(docs.columns) + 1) if (name := f"dropped_{i}") not in docs.columns)
    lines, changed = drop_recurring_lines(docs, count_as=count), F.col(count) > 0
    return lines.select(*[
        F.when(changed, F.char_length("text")).otherwise(F.col(c)).cast(kind).alias(c) if c == "n_chars" else F.col(c)
        for c, kind in docs.dtypes])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: that with the least doc_id, or one without if none has any.

    A repeated row is a copy like any other. Texts without words, null ones among them,
    are in no group and all stay. An empty table gives no rows.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = stored(group_near_duplicates(docs.select(key, "text").withColumnRenamed("key", "doc_id"))
                    .where("n_shingles > 0").groupBy(F.col("doc_id").alias("key"), "component_id")
                    .agg(F.count("*").alias("rows")), "groups")
    ids = docs.select("doc_id", key).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = groups.join(ids, "key").groupBy("component_id").agg(first.alias("kept"))
    copies = stored(groups.join(kept, "component_id").where("key <> kept or rows > 1")
                    .select("key", (F.col("key") == F.col("kept")).alias("repeated")), "copies")
    single = without(docs, copies.select("key"), "doc_id", "text")
    repeated = copies.where("repeated").select(F.col("key").alias("repeated_key"))
    once = (docs.join(broadcast_if_small(repeated, F.lit(8)), F.xxhash64(docs["doc_id"], docs["text"]) == repeated["repeated_key"])
            .dropDuplicates(["repeated_key"]).select(docs.columns))
    return single.union(once) if repeated.take(1) else single


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item of 40 letters or more.

    Shorter items may stand in any text by chance. Null and empty texts hold none.
    Repeated rows share their fate. An empty table gives no rows.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_items(texts, read(spark, folder, "benchmark")).where(F.col("item_letters") >= SHORT_LETTERS)
    return without(docs, stored(leaks.select("doc_id").distinct(), "leaks"), "text")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of 1,024 tokens; null texts count as empty, and repeated rows are packed each."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality classifier", keep_good_documents), ("line dedup", drop_boilerplate),
          ("near duplicates", keep_one_of_each_group), ("benchmark decontamination", drop_benchmark_leaks),
          ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
