"""Merkle fingerprints of documents, in DataFrame functions only.

A text is a tree: sections are parted by empty lines, paragraphs are lines, and
pieces are a few words each. A piece ends after a word that the word's own hash
picks, so an edit changes only the pieces around it. A paragraph's digest covers its
text, a section's its paragraphs' digests, and the root all sections' digests, so
equal roots mean equal texts. A fingerprint holds four fields, parted by spaces:

    root | section digests | paragraph digests | piece digests, paragraphs parted by points

Where roots differ, the paragraph digests locate the edits. Likeness is the share of
pieces in common: those of equal paragraphs first, then equal ones among the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import read

PIECE_WORDS = 8  # on average
BRANCH_DIGITS = 8
# A word of at most 32 letters with the blanks after it; in scripts without blanks, a letter.
UNIT = r"(?s)[^\s\u3000-\uFFFF]{1,32}\s*|."
PIECE_END = "\u0001"
GROUP = 64  # range bounds are searched in groups of this many


def fingerprint(text: Column) -> Column:
    """The Merkle fingerprint of a text that is not null."""
    lines = F.split(text, "\n", -1)
    paragraphs = F.transform(lines, F.md5)
    # An empty line's digest parts the sections in the joined paragraph digests.
    parted = F.split(F.array_join(paragraphs, ""), "d41d8cd98f00b204e9800998ecf8427e", -1)
    sections = F.transform(parted, F.md5)
    pieces = F.transform(lines, piece_digests)
    short = lambda digests: F.array_join(F.transform(digests, lambda d: F.substring(d, 1, BRANCH_DIGITS)), "")
    return F.concat_ws(" ", F.md5(F.array_join(sections, "")), short(sections), short(paragraphs),
                       F.array_join(pieces, "."))


def piece_digests(line: Column) -> Column:
    """The digests of a paragraph's pieces, end to end."""
    ended = F.transform(F.regexp_extract_all(line, F.lit(UNIT), F.lit(0)),
                        lambda unit: F.when(F.crc32(unit) % PIECE_WORDS == 0, F.concat(unit, F.lit(PIECE_END))).otherwise(unit))
    pieces = F.filter(F.split(F.array_join(ended, ""), PIECE_END, -1), lambda piece: piece != "")
    return F.array_join(F.transform(pieces, lambda piece: F.substring(F.md5(piece), 1, BRANCH_DIGITS)), "")


def _field(fingerprint: Column, number: int) -> Column:
    return F.split_part(fingerprint, F.lit(" "), F.lit(number))


def _digests(joined: Column) -> Column:
    return F.regexp_extract_all(joined, F.lit("[^.]{%d}" % BRANCH_DIGITS), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """1 for equal fingerprints, else the share of their distinct pieces that both have, below 1.

    Equal paragraphs are settled as a whole; only the pieces of the others are compared.
    """
    a, b = (F.array_distinct(F.split(_field(f, 4), r"\.", -1)) for f in (one, other))
    same = F.length(F.array_join(F.array_intersect(a, b), "")) / BRANCH_DIGITS
    rest, other_rest = (F.array_distinct(_digests(F.array_join(F.array_except(x, y), ""))) for x, y in ((a, b), (b, a)))
    total = 2 * same + F.size(rest) + F.size(other_rest)
    common = 2 * (same + F.size(F.array_intersect(rest, other_rest))) / F.greatest(F.lit(1.0), total)
    return F.when(one == other, 1.0).otherwise(F.least(common, F.lit(0.999)))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs that differ, by place; empty if the roots are equal."""
    a, b = (_digests(_field(f, 3)) for f in (one, other))
    places = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    return F.when(one == other, F.array().cast("array<int>")).otherwise(
        F.filter(places, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i))))


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds lie below the value, found by group and then within it."""
    if not bounds:
        return F.lit(0)
    groups = [bounds[i:i + GROUP] for i in range(0, len(bounds), GROUP)]
    below = lambda numbers: F.size(F.filter(numbers, lambda b: b < value))
    group = F.greatest(F.lit(0), below(F.array(*[F.lit(g[0]) for g in groups])) - 1)
    return group * GROUP + below(F.get(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the next row by falling doc_id, the first row's after the last.

    Rows are dealt into ranges of doc_id. The first row of each range is copied
    to the end of the range before it, so no range needs another, and none is
    sorted in one task with all. Null ids come last; equal ids follow one
    another in the order of their columns.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    number = F.coalesce(-_range_number(F.col("doc_id"), sorted({int(b) for b in bounds})), F.lit(1))
    ids = docs.select("doc_id", F.when(F.col("doc_id").isNull(), 1).otherwise(number).alias("range"))
    heads = sorted(ids.groupBy("range").agg(F.max("doc_id")).collect())
    copies = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    copies = spark.createDataFrame(copies, "head long, copy_to int")
    dealt = (docs.withColumn("range", F.when(F.col("doc_id").isNull(), 1).otherwise(number))
             .join(F.broadcast(copies), F.col("doc_id").eqNullSafe(F.col("head")), "left")
             .withColumn("place", F.explode(F.when(F.col("copy_to").isNull(), F.array(F.struct(F.col("range"), F.lit(0).alias("copy"))))
                         .otherwise(F.array(F.struct(F.col("range"), F.lit(0).alias("copy")),
                                            F.struct(F.col("copy_to").alias("range"), F.lit(1).alias("copy")))))))
    order = Window.partitionBy("place.range").orderBy(
        "place.copy", F.desc_nulls_last("doc_id"), *[F.desc(c) for c in columns])
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("place.copy = 0")
            .select(*docs.columns, "next"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one whose second half is the next document's start.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts count as empty. A single document is
    its own next, and an empty table gives no rows. Columns other than doc_id and
    text are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    rows = rows.withColumn("n_chars", size.cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half)))
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how near they are."""
    return compare_with_edited(read(spark, folder, "documents"))
