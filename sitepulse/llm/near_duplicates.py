"""Similarity join of documents on word shingles, and the groups that its links form.

Two documents link if their sets of distinct five-word shingles have a Jaccard
similarity of 0.8 or more. No link is missed:

1. Documents with equal sets are one node from here on.
2. The document frequency of every shingle is counted over all documents; the
   frequent ones go last in the order that prefixes are taken in.
3. Large families of near copies are settled around pivots. Jaccard distance is
   a metric, so whatever links to a member of a pivot's family (0.8 or more like
   the pivot) is itself at least 0.6 like the pivot. Every document is compared
   with the pivots in passing, the outer ring with the members block by block, and
   the members need no further search.
4. All others meet by prefixes. Two linked documents share four ninths of the sum of
   their sizes, so the smaller one is found by a prefix of little more than a ninth of
   its shingles, the larger one by a fifth. Variants of one page that are too unlike to
   link have enough text of their own to fill the shorter prefix, and never meet.
   A document whose prefix would bring many candidates takes a longer one and asks
   for as many more common shingles: two linked documents share at least as many
   prefix shingles as the smaller demand of the two. Only pairs that meet it are
   verified on whole sets.

Sets and shingles are known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.components import components
from sitepulse.llm.tables import broadcast_if_small, per_slice, read, slices, stored
from sitepulse.llm.words import find_words, mix, shingle_sets

PERCENT, RING_PERCENT = 80, 60
FREQUENT_FROM = 12  # documents
MOST_FREQUENT = 1 << 20  # shingles whose frequency is broadcast
PIVOTS, PIVOT_SHINGLES = 2048, 4 << 20  # bounds of the broadcast pivots
MOST_DEMAND = 8
VERIFY_COST = 16  # of a candidate, counted in prefix matches
RARE_MATCHES = 0.05  # assumed for a shingle that is not frequent
BLOCK_SETS = 2000
RANGE_SHINGLES = 4 << 20  # counted at a time, about
PACKED_SHINGLES = 1 << 20  # counted by a task before it sends them
SLICE_BYTES = 1 << 19


def needed_overlap(size: int, percent: int = PERCENT) -> int:
    """The least number of common shingles that a linked document of any size shares."""
    return -(-size * percent // 100)


def shared_as_smaller(size: int) -> int:
    """The least number of common shingles with a linked document that is no smaller."""
    return -(-2 * size * PERCENT // (100 + PERCENT))


def linked(common, size, other_size, percent: int = PERCENT):
    return 100 * common >= percent * (size + other_size - common)


def set_ids(sets: list[np.ndarray]) -> list[int]:
    """A hash of each whole set, whatever its order; 0 for an empty one."""
    sizes = np.array([len(s) for s in sets], np.int64)
    ids, filled = np.zeros(len(sets), np.int64), np.flatnonzero(sizes)
    if len(filled):
        shingles, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
        mixed = (np.bitwise_xor.reduceat(mix(shingles + np.uint64(7)), starts)
                 + np.add.reduceat(shingles, starts) + sizes[filled].astype(np.uint64))
        ids[filled] = mix(mixed).view(np.int64)
    return ids.tolist()


def _new_sets(batches, seen: set[int]):
    """(doc_id, set id, shingles) of every batch's documents whose set this task has not met."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            found = []
            sets = shingle_sets(find_words(part.column("text"), lower=True))
            for doc_id, key, shingles in zip(part.column("doc_id").to_pylist(), set_ids(sets), sets, strict=True):
                if len(shingles) and key not in seen:
                    seen.add(key)
                    found.append((doc_id, key, shingles))
            if found:
                yield found


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id (0 for no shingles) of every document."""
    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(find_words(part.column("text"), lower=True))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(set_ids(sets), pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(per_slice(describe), "doc_id long, n_shingles long, set_id long")


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of a sorted array, and how often each occurs."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.append(starts, len(keys)))


def frequent_shingles(docs: DataFrame, shingles: int, most: int = MOST_FREQUENT) -> tuple[int, np.ndarray, np.ndarray]:
    """Shift, shortened hashes (sorted) and document counts of the most frequent shingles.

    ``shingles`` is the number of all documents' shingles. It sets how many ranges
    the hashes are cut into, so that a range stays small however large the input.
    Tasks count their shingles in portions first, so one that very many documents
    share arrives once for each portion. A portion sends a blob for each range with
    32-bit remainders: each shingle once, and the repeated ones again with their
    further counts. A hash keeps 32 bits and those of its range. Copies met by one
    task count once.
    """
    bits = min(31, max(1, (shingles // RANGE_SHINGLES).bit_length()))
    shift = np.uint64(32 - bits)

    def portions(batches):
        held, total = [], 0
        for found in _new_sets(batches, set()):
            # Copied, as a set would keep the whole array alive that it is part of.
            held.append(np.concatenate([own for *_, own in found]))
            total += len(held[-1])
            if total >= PACKED_SHINGLES:
                yield np.concatenate(held)
                held, total = [], 0
        if held:
            yield np.concatenate(held)

    def pack(batches):
        for portion in portions(batches):
            keys, times = _counted(np.sort(portion >> shift))
            ranges = (keys >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
            blobs = []
            for begin, end in zip(starts, np.append(starts[1:], len(keys)), strict=True):
                own, more = keys[begin:end].astype(np.uint32), times[begin:end].astype(np.uint32) - 1
                blobs.append((own.tobytes(), own[more > 0].tobytes(), more[more > 0].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges[starts]), *[pa.array(c, pa.binary()) for c in zip(*blobs, strict=True)]],
                ["range", "shingles", "repeated", "further"])

    def count(key, table):
        def joined(name):
            return np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)

        keys, counts = _counted(np.sort(joined("shingles")))
        np.add.at(counts, np.searchsorted(keys, joined("repeated")), joined("further").astype(np.int64))
        frequent = counts >= FREQUENT_FROM
        found = keys[frequent].astype(np.int64) + (key[0].as_py() << 32)
        return pa.table({"shingle": found, "documents": counts[frequent]})

    packed = docs.mapInArrow(pack, "range long, shingles binary, repeated binary, further binary")
    counts = stored(packed.groupBy("range").applyInArrow(count, "shingle long, documents long"), "frequent")
    least, total = FREQUENT_FROM, 0
    sizes = counts.groupBy(F.floor(F.log2("documents")).alias("power")).count().orderBy(F.desc("power")).collect()
    for row in sizes:
        total += row["count"]
        if total > most:
            least = 2 ** (row["power"] + 1)
            break
    kept = counts.where(F.col("documents") >= least).toArrow().sort_by("shingle")
    return int(shift), kept["shingle"].to_numpy().astype(np.uint64), kept["documents"].to_numpy()


def _documents_with(shingles: np.ndarray, frequent) -> np.ndarray:
    """How many documents hold each shingle: the count of a frequent one, else 1."""
    shift, keys, counts = frequent
    if not len(keys):
        return np.ones(len(shingles), np.int64)
    own = shingles >> np.uint64(shift)
    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
    return np.where(keys[at] == own, counts[at], 1)


def choose_pivots(docs: DataFrame, frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pivots of the largest families: their set ids and sizes, and their shingles with owners, sorted.

    Documents made mostly of frequent shingles gather under the smallest hash
    among those. The one with the largest frequent share stands for each
    gathering. Pivots are less than 0.6 alike.
    """
    def gather(batches):
        for found in _new_sets(batches, set()):
            rows = []
            for doc_id, key, shingles in found:
                known = _documents_with(shingles, frequent.value) > 1
                if 2 * known.sum() > len(shingles):
                    rows.append((int(mix(shingles[known]).min().view(np.int64)), float(known.mean()), doc_id, key))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["gathering", "share", "doc_id", "set_id"])

    gathered = (docs.mapInArrow(gather, "gathering long, share double, doc_id long, set_id long")
                .groupBy("gathering").agg(F.count("*").alias("n"), F.max(F.struct("share", "doc_id", "set_id")).alias("best"))
                .where("n > 2").orderBy(F.desc("n"), "gathering").limit(PIVOTS).collect())
    rank = {row["best"]["doc_id"]: i for i, row in reversed(list(enumerate(gathered)))}
    texts = docs.where(F.col("doc_id").isin(list(rank))) if rank else docs.limit(0)
    sets = [row for row in texts.mapInArrow(_sets_of, "doc_id long, set_id long, shingles binary").toLocalIterator()]
    ids, sizes, owned, owners, total = [], [], [], [], 0
    index: dict[int, list[int]] = {}
    for row in sorted(sets, key=lambda r: (rank[r["doc_id"]], r["set_id"])):
        shingles = np.frombuffer(row["shingles"], np.uint64)
        common = np.bincount([p for s in shingles.tolist() for p in index.get(s, ())], minlength=len(ids) or 1)
        close = any(linked(int(c), len(shingles), n, RING_PERCENT) for c, n in zip(common, sizes, strict=False))
        if close or total + len(shingles) > PIVOT_SHINGLES:
            continue
        for s in shingles.tolist():
            index.setdefault(s, []).append(len(ids))
        owned.append(shingles)
        owners.append(np.full(len(shingles), len(ids)))
        ids.append(row["set_id"])
        sizes.append(len(shingles))
        total += len(shingles)
    if not ids:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owned, owners = np.concatenate(owned), np.concatenate(owners)
    order = np.argsort(owned, kind="stable")
    return np.array(ids), np.array(sizes), owned[order], owners[order]


def _sets_of(batches):
    for found in _new_sets(batches, set()):
        yield pa.RecordBatch.from_arrays(
            [pa.array([d for d, *_ in found], pa.int64()), pa.array([k for _, k, _ in found], pa.int64()),
             pa.array([s.tobytes() for *_, s in found], pa.binary())], ["doc_id", "set_id", "shingles"])


def near_pivots(shingles: np.ndarray, pivots) -> list[tuple[int, bool]]:
    """(set id of the pivot, whether linked) for every pivot at least 0.6 alike."""
    ids, sizes, owned, owners = pivots
    first, last = np.searchsorted(owned, shingles), np.searchsorted(owned, shingles, "right")
    held = last > first
    if 100 * held.sum() < RING_PERCENT * len(shingles):
        return []
    places = np.concatenate([np.arange(a, b) for a, b in zip(first[held], last[held], strict=True)])
    common = np.bincount(owners[places], minlength=len(ids))
    close = np.flatnonzero(linked(common, len(shingles), sizes, RING_PERCENT))
    return [(int(ids[p]), bool(linked(common[p], len(shingles), sizes[p]))) for p in close]


def prefix(shingles: np.ndarray, frequent) -> tuple[np.ndarray, int, int]:
    """The shingles to search by, rare ones first; how many of them find larger documents; and how many must be shared.

    At most (matches in the prefix / demand) documents can meet a demand, so the
    demand with the least matches plus verifications is taken.
    """
    documents = _documents_with(shingles, frequent)
    order = np.argsort(documents, kind="stable")
    size = len(shingles)
    least, least_as_smaller = size - needed_overlap(size) + 1, size - shared_as_smaller(size) + 1
    demands = np.arange(1, min(MOST_DEMAND, size - least + 1) + 1)
    matches = np.cumsum(documents[order] - 1 + RARE_MATCHES)[least_as_smaller - 1 + demands - 1]
    demand = int(demands[np.argmin(matches * (1 + VERIFY_COST / demands))])
    return shingles[order[:least + demand - 1]], least_as_smaller + demand - 1, demand


SEARCH = "set_id long, size int, pivot long, member boolean, shingles binary, demand int, short int, prefix array<long>"


def search_rows(docs: DataFrame, frequent, pivots) -> DataFrame:
    """A row for each pivot near a set, with its shingles; and one with its prefix unless a pivot settles it."""
    def search(batches):
        for found in _new_sets(batches, set()):
            rows = []
            for _, key, shingles in found:
                near = near_pivots(shingles, pivots.value)
                rows += [(key, len(shingles), pivot, member, shingles.tobytes(), None, None, None) for pivot, member in near]
                if not any(member for _, member in near):
                    chosen, short, demand = prefix(shingles, frequent.value)
                    rows.append((key, len(shingles), None, None, None, demand, short, chosen.view(np.int64)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.int32(),
                     pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["set_id", "size", "pivot", "member", "shingles", "demand", "short", "prefix"])

    return docs.mapInArrow(search, SEARCH)


def dealt_blocks(near: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each pivot's members and its ring, both dealt into blocks of bounded size.

    Every pair of a member block and a ring block is a group of its own, so a
    block comes once for each block of the other side.
    """
    near = near.dropDuplicates(["pivot", "set_id"])
    blocks = near.groupBy("pivot").agg(*[
        F.ceil(F.count_if(side) / BLOCK_SETS).cast("int").alias(name)
        for name, side in (("blocks", F.col("member")), ("ring_blocks", ~F.col("member")))])
    near = near.join(F.broadcast(blocks.where("blocks > 0 and ring_blocks > 0")), "pivot")  # a row for each pivot

    def dealt(n):
        return F.pmod(F.xxhash64("set_id"), n).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    members = near.where("member").withColumn("block", dealt("blocks")).withColumn("ring_block", every("ring_blocks"))
    ring = near.where("not member").withColumn("ring_block", dealt("ring_blocks")).withColumn("block", every("blocks"))
    columns = ["pivot", "block", "ring_block", "set_id", "shingles"]
    return members.select(columns), ring.select(columns)


def ring_links(near: DataFrame) -> DataFrame:
    """Links between each pivot's ring and its members; one for each ring document and block is enough.

    Members are linked to one another through the pivot.
    """
    members, ring = dealt_blocks(near)
    # New names for the same columns, so that the two sides can be told apart.
    ring = ring.select(*[F.col(c).alias(f"other_{c}") for c in ring.columns])

    def compare(members, ring):
        links = []
        if members.num_rows and ring.num_rows:
            sets = [np.frombuffer(s, np.uint64) for s in members["shingles"].to_pylist()]
            sizes, ids = np.array([len(s) for s in sets]), members["set_id"].to_numpy()
            every, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
            for key, shingles in zip(ring["other_set_id"].to_pylist(), ring["other_shingles"].to_pylist(), strict=True):
                own = np.frombuffer(shingles, np.uint64)
                at = np.minimum(np.searchsorted(own, every), len(own) - 1)
                common = np.add.reduceat((own[at] == every).astype(np.int64), starts)
                hits = np.flatnonzero(linked(common, len(own), sizes))
                links += [(key, int(ids[hits[0]]))] if len(hits) else []
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (members.groupBy("pivot", "block", "ring_block")
            .cogroup(ring.groupBy("other_pivot", "other_block", "other_ring_block"))
            .applyInArrow(compare, "a long, b long"))


def prefix_candidates(rows: DataFrame) -> DataFrame:
    """Pairs of sets whose prefixes, the smaller set's short one, share at least the smaller of their demands."""
    larger = (rows.select(F.posexplode("prefix").alias("place", "shingle"), "set_id", "size", "demand", "short")
              .repartition("shingle").dropDuplicates(["shingle", "set_id"]))
    smaller = larger.where("place < short").select(
        "shingle", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "size", "demand")])
    close = ((F.struct("other_size", "other_set_id") < F.struct("size", "set_id"))
             & (100 * F.col("other_size") >= PERCENT * F.col("size")))
    return (larger.join(smaller, "shingle").where(close)
            .groupBy(F.col("other_set_id").alias("a"), F.col("set_id").alias("b"))
            .agg(F.count("*").alias("common"), F.min(F.least("demand", "other_demand")).alias("demand"))
            .where("common >= demand").select("a", "b"))


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are 0.8 or more alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set_id", "left_semi")
    holders = stored(holders.select("doc_id"), "holders")
    whole = stored(docs.join(broadcast_if_small(holders, F.lit(8)), "doc_id", "left_semi")
                   .mapInArrow(_sets_of, "doc_id long, set_id long, shingles binary")
                   .dropDuplicates(["set_id"]), "sets")

    def compare(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                at = np.minimum(np.searchsorted(one, other), len(one) - 1)
                keep.append(bool(linked(int((one[at] == other).sum()), len(one), len(other))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    other = whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the least doc_id that links reach, the document's own included.

    A null or empty text, and one without words, has no shingles and no links.
    Equal texts are linked. Repeated rows each get their row; an empty table
    gives none. Columns other than doc_id and text are ignored.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    sets = stored(describe_sets(docs), "described")
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = context.broadcast(frequent_shingles(docs, shingles))
    pivots = context.broadcast(choose_pivots(docs, frequent))
    rows = stored(search_rows(docs, frequent, pivots), "search")
    near = rows.where("pivot is not null")
    pairs = stored(prefix_candidates(rows.where("pivot is null")), "pairs")
    links = (near.where("member").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
             .union(ring_links(near)).union(verified(pairs, docs, sets)))
    of_set = components(links)
    joined = sets.join(of_set, sets["set_id"] == of_set["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return joined.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read(spark, folder, "documents"))
