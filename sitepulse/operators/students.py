"""Row-level student operators: filters, bands, partitioning, union, numbered sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import checkpoint_root
from sitepulse.functions.bands import age_band
from sitepulse.functions.json_fields import compact_json
from sitepulse.operators.running import running_reduce, running_totals


def aged_between(students: DataFrame, low: int = 15, high: int = 20) -> DataFrame:
    """Students with low <= age <= high; a null age never matches."""
    return students.where(F.col("age").between(low, high))


def with_band(students: DataFrame) -> DataFrame:
    return students.withColumn("band", age_band(F.col("age")))


def partition_by_age(students: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by age so that each age sits in one partition."""
    if num_partitions:
        return students.repartition(num_partitions, "age")
    return students.repartition("age")


def write_partitioned_by_age(students: DataFrame, path: str) -> None:
    """Store rows in one folder per age, each written by the task holding that age."""
    partition_by_age(students).write.mode("overwrite").partitionBy("age").parquet(path)


def self_union(students: DataFrame) -> DataFrame:
    """Every row twice; nothing is removed as a duplicate."""
    return students.unionByName(students)


def utf16_order(text: Column) -> Column:
    """Sort key comparing strings by UTF-16 code units (Java's String order)."""
    return F.encode(text, "UTF-16BE")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in the given order without funnelling them through one task.

    Rows are range-partitioned and sorted within partitions; each row's
    position is the number of rows in earlier partitions plus its index in its
    own. The sorted data is checkpointed so that both passes see the same
    partition boundaries; the per-partition counts hold one row per partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    index = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, (F.col("_offset") + index + 1).cast("bigint")).drop(
        "_mid", "_part", "_offset")


def multi_key_sort(students: DataFrame) -> DataFrame:
    """id ascending, age descending, name ascending (UTF-16 order); nulls last throughout."""
    order = [F.col("id").asc_nulls_last(), F.col("age").desc_nulls_last(),
             utf16_order(F.col("name")).asc_nulls_last()]
    return number_rows(students, order).select("position", "id", "name", "age")


def age_counts(students: DataFrame) -> DataFrame:
    return (students.where(F.col("age").isNotNull()).groupBy("age")
            .agg(F.count(F.lit(1)).alias("row_count")))


def running_count_per_age(students: DataFrame, block_size: int | None = None) -> DataFrame:
    rows = students.where(F.col("age").isNotNull()).select("seq", "age")
    kw = {"block_size": block_size} if block_size else {}
    return running_totals(rows, ["age"], "seq", {"running_count": F.lit(1)}, **kw)


def _band_first(banded: DataFrame) -> DataFrame:
    """id and name of each band's first row; one row per band label (three at most)."""
    first = F.min(F.struct("seq", "id", "name"))
    return banded.groupBy("band").agg(first.alias("_first")).select(
        "band", F.col("_first.id").alias("id"), F.col("_first.name").alias("name"))


def running_age_sum_per_band(students: DataFrame, block_size: int | None = None) -> DataFrame:
    banded = with_band(students.where(F.col("age").isNotNull()))
    kw = {"block_size": block_size} if block_size else {}
    sums = running_totals(banded.select("seq", "band", "age"), ["band"], "seq",
                          {"age_sum": F.col("age")}, **kw)
    return (sums.join(F.broadcast(_band_first(banded)), "band")
            .select("seq", "band", "id", "name", "age_sum"))


def band_age_totals(students: DataFrame) -> DataFrame:
    banded = with_band(students.where(F.col("age").isNotNull()))
    first = F.min(F.struct("seq", "id", "name"))
    return banded.groupBy("band").agg(
        first.alias("_first"),
        F.sum(F.col("age").cast("bigint")).alias("age_sum"),
        F.count(F.lit(1)).alias("row_count"),
    ).select("band", F.col("_first.id").alias("id"), F.col("_first.name").alias("name"),
             "age_sum", "row_count")


def _foldable(students: DataFrame) -> DataFrame:
    return with_band(students.where(F.col("age").isNotNull() & F.col("id").isNotNull()))


def running_reduce_per_band(students: DataFrame) -> DataFrame:
    return running_reduce(_foldable(students))


def running_reduce_final_per_band(students: DataFrame) -> DataFrame:
    return running_reduce(_foldable(students), final_only=True)


def student_json(students: DataFrame) -> DataFrame:
    """Message value of each student: keys age, id, name; nulls left out."""
    value = compact_json([("age", F.col("age")), ("id", F.col("id")), ("name", F.col("name"))])
    return students.select("seq", value.alias("value"))
