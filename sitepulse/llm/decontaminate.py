"""Benchmark decontamination: find test items in documents, small edits included.

An item may differ by ``error_rate`` of its length. Cut into one piece more than
that number of errors, it must keep at least one piece unharmed wherever it
occurs. So the pieces of all items are searched exactly, in one pass over each
whole text, and every hit is verified around its place with Myers' bit-parallel
edit distance.

Both sides are compared in lower case with every run of blanks as one space.
Items are handled in blocks of bounded size, each a pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.tables import per_slice, read

ERROR_RATE = 0.05
SHORT_LETTERS = 40  # a shorter item says too little to allow for edits
BLOCK_CHARACTERS = 4 << 20
HITS = "doc_id long, item_id long, errors int, text_end long, item_letters int"


def plain(text: str) -> str:
    """Lower case, with every run of blanks as one space and none at the ends."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """The item cut into ``errors + 1`` parts of nearly equal length, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def closest_end(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where that part ends.

    Myers' method: a column of the distance table is two integers whose bits are
    the steps up and down between its rows.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    rises, falls, distance = full, 0, size
    best, end = size, 0
    for at, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        flat = same | falls
        diagonal = (((same & rises) + rises) ^ rises) | same
        right_up = falls | (full & ~(diagonal | rises))
        right_down = rises & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        rises = right_down | (full & ~(flat | right_up))
        falls = right_up & flat
        if distance < best:
            best, end = distance, at
    return best, end


def item_errors(item: str, rate: float) -> int:
    return int(len(item) * rate) if len(item) >= SHORT_LETTERS else 0


def stands_alone(text: str, begin: int, end: int) -> bool:
    """Whether no letter or digit touches this part of a text."""
    return not text[max(0, begin - 1):begin].isalnum() and not text[end:end + 1].isalnum()


def blocks(items: DataFrame, rate: float, most: int = BLOCK_CHARACTERS):
    """Items as (id, text, errors), streamed to the driver in blocks of at most ``most`` characters.

    Each block is broadcast; more items mean more blocks, not larger ones.
    """
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        text = plain(row["text"])
        if text:
            block.append((row["item_id"], text, item_errors(text, rate)))
            size += len(text)
            if size >= most:
                yield block
                block, size = [], 0
    if block:
        yield block


def _matcher(block):
    """An automaton of all pieces; a piece leads to the items and places it stands for."""
    owners = defaultdict(list)
    for i, (_, text, errors) in enumerate(block):
        for at, piece in pieces(text, errors):
            owners[piece].append((i, at))
    automaton = ahocorasick.Automaton()
    for piece, found in owners.items():
        automaton.add_word(piece, (len(piece), found))
    automaton.make_automaton()
    return automaton


def hits_in(text: str, block, automaton) -> list[tuple[int, int, int]]:
    """(item_id, errors, end in the compared text, letters) for each item within its budget, at its best place."""
    text, best, tried = plain(text), {}, set()
    for end, (length, owners) in automaton.iter(text):
        for i, at in owners:
            item_id, item, errors = block[i]
            begin = end + 1 - length - at
            if (i, begin) in tried or best.get(i, (errors + 1,))[0] == 0:
                continue
            tried.add((i, begin))
            if len(item) < SHORT_LETTERS:
                if stands_alone(text, begin, end + 1):
                    best[i] = (0, end + 1)
                continue
            low = max(0, begin - errors)
            distance, stop = closest_end(item, text[low:begin + len(item) + errors])
            if distance <= errors and distance < best.get(i, (errors + 1,))[0]:
                best[i] = (distance, low + stop)
    return [(block[i][0], *found, len(block[i][1])) for i, found in sorted(best.items())]


def find_items(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """Every document that holds a test item: doc_id, item_id, errors, text_end, item_letters.

    An item counts as held if some part of the text is within ``rate`` of the
    item's length in single-letter edits; ``text_end`` is where the closest part
    ends in the compared form of the text. Null and empty texts hold nothing.
    Items shorter than 40 letters count only where they stand word for word; ordinary
    text may hold them by chance, so ``item_letters`` lets the caller decide. Null and
    empty items are held by nothing. Repeated documents and repeated items are reported
    one by one; an empty table on either side gives no rows.
    """
    spark, found = docs.sparkSession, None
    for block in blocks(items, rate):
        shared = spark.sparkContext.broadcast({"block": block})

        def search(part: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            kept = shared.value
            if "automaton" not in kept:
                kept["automaton"] = _matcher(kept["block"])
            rows = [(doc_id, *hit)
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(),
                                            strict=True) if text
                    for hit in hits_in(text, kept["block"], kept["automaton"])]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["doc_id", "item_id", "errors", "text_end", "item_letters"])

        hits = docs.select("doc_id", "text").mapInArrow(per_slice(search), HITS)
        found = hits if found is None else found.union(hits)
    return spark.createDataFrame([], HITS) if found is None else found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each item they hold."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
