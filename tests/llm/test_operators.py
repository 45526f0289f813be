"""Training-data operators against brute-force versions and exact round trips.

All texts are made up for the tests. The odd rows hold a null, an empty and a
blank text, repeated rows, and columns whose names the operators use themselves.
"""

import gzip
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sitepulse.llm import (decontaminate, fingerprints, lines, near_duplicates, packing, passages,
                           quality, tokens, urls, warc)
from sitepulse.llm.words import find_words, shingle_sets

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "to") for b in ("ra", "den", "vik", "pal", "sor", "tin")]


def text(rng, n, line=12):
    words = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + line]) for i in range(0, n, line))


def edited(rng, source, share):
    return " ".join("new" + w if rng.random() < share else w for w in source.split(" "))


def documents(spark, texts):
    """Rows with clashing extra columns; the last three texts are odd, and the first row is repeated."""
    texts = [*texts, None, "", " \n\t"]
    rows = [(i, t, "x", 1.0, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]],
                                 "doc_id long, text string, component_id string, score double, length int")


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def spec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_file()


@pytest.fixture(scope="module")
def family_docs(spark):
    rng = random.Random(3)
    texts = [text(rng, rng.randint(1, 90)) for _ in range(60)]
    for size, share in ((40, 0.02), (5, 0.03)):
        source = text(rng, 120)
        texts += [source, *(edited(rng, source, share * rng.random() * 2) for _ in range(size))]
    return documents(spark, [*texts, "one two", "one two", "ONE two"])


def test_windowed_encoding_equals_whole_encoding(spec):
    rng, library = random.Random(1), Tokenizer.from_str(spec)
    encoder = tokens.Encoder(spec, window=64, overlap=16)
    parts = ["the ", "  ", "\n\n", "kara", "<|endoftext|>", "é", "日本", "\t", "'s", "x" * 90, "🙂", " " * 70]
    for _ in range(300):
        whole = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        assert encoder.encode(whole).tolist() == library.encode(whole, add_special_tokens=False).ids


def test_token_counts_of_odd_rows(spark, spec):
    found = rows_of(tokens.count_tokens(documents(spark, ["the end"]), spec, 1), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert found == [(0, 7, 2, True), (0, 7, 2, True), (1, 0, 0, False), (2, 0, 0, False), (3, 3, 3, True)]


def test_packing_places_every_token_once(spark, spec):
    rng = random.Random(2)
    docs = documents(spark, [text(rng, rng.randint(1, 200)) for _ in range(80)])
    pieces = packing.pack_documents(docs, spec, size=64).collect()
    counts = {r["doc_id"]: r["n_tokens"] + 1 for r in tokens.count_tokens(docs, spec, 1).collect()}
    assert sum(p["length"] for p in pieces) == sum(counts.values()) + counts[0]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert p["piece"] == 0 or p["length"] == 64
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(p["length"] for p in pieces) / 64 + 1


def test_variants_of_one_page_do_not_meet(spark):
    """Pages that share seven tenths of their shingles are no candidates, however many there are."""
    rng = random.Random(12)
    page = text(rng, 300)
    docs = spark.createDataFrame([(i, f"{page}\n{text(rng, 60)}") for i in range(200)], "doc_id long, text string")
    context = spark.sparkContext
    frequent = context.broadcast(near_duplicates.frequent_shingles(docs, 20_000))
    pivots = context.broadcast(near_duplicates.choose_pivots(docs, frequent))
    rows = near_duplicates.search_rows(docs, frequent, pivots).where("pivot is null")
    assert rows.count() > 190
    assert near_duplicates.prefix_candidates(rows).count() < 200


def test_near_duplicates_equal_brute_force(family_docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_duplicates.group_near_duplicates(family_docs).collect()}
    sets = {}
    for row in family_docs.collect():
        words = (row["text"] or "").lower().split()
        sets[row["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    assert found == {d: (len(s), group[d]) for d, s in sets.items()}


def test_frequent_shingles_are_counted_exactly_in_ranges_and_portions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "RANGE_SHINGLES", 100)
    monkeypatch.setattr(near_duplicates, "PACKED_SHINGLES", 200)
    monkeypatch.setattr(near_duplicates, "SLICE_BYTES", 500)
    rng = random.Random(8)
    footer, notice = text(rng, 12), text(rng, 9)
    texts = [" ".join([text(rng, 15), footer, notice if i % 3 else ""]) for i in range(90)]
    docs = documents(spark, texts).where("doc_id > 0").repartition(3)
    shift, keys, counts = near_duplicates.frequent_shingles(docs, 3000)
    sets = shingle_sets(find_words(pa.array(texts[1:]), lower=True))
    wanted = Counter(int(s) >> shift for own in sets for s in own)
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == {k: n for k, n in wanted.items() if n >= 12}
    assert max(counts) == 89
    assert len({int(k) >> 32 for k in keys}) > 5


def test_shingles_of_short_and_blank_texts_do_not_reach_into_the_next():
    texts = [None, "a", "", "a b c d", "a b c d e", "a b c d e a b c d e", " \n", "A b c d", "x y"]
    sets = shingle_sets(find_words(pa.array(texts), lower=True))
    assert [len(own) for own in sets] == [0, 1, 0, 1, 1, 5, 0, 1, 1]
    ids = near_duplicates.set_ids(sets)
    assert ids[3] == ids[7] and ids[0] == ids[2] == ids[6] == 0 and len(set(ids)) == 6


def test_a_large_batch_of_texts_is_searched_in_little_memory():
    rng = random.Random(9)
    texts = [text(rng, 400) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        for found in near_duplicates._new_sets([batch], set()):
            del found
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 << 20, f"{peak >> 20} MB for {batch.nbytes >> 20} MB of text"


def test_a_large_ring_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 50)
    rng = np.random.default_rng(12)
    pivot = np.sort(rng.integers(0, 2**63, 100, np.uint64))
    # All members hold 90 of the pivot's 100 shingles. Half of the ring is 0.83 like them, the other half 0.6.
    rows = [(1000 + i, 1, True, pivot[10:].tobytes()) for i in range(120)]
    rows += [(i, 1, False, (pivot[25:] if i < 200 else pivot[:70]).tobytes()) for i in range(400)]
    near = spark.createDataFrame(rows, "set_id long, pivot long, member boolean, shingles binary")
    for side in near_duplicates.dealt_blocks(near):
        assert max(r["count"] for r in side.groupBy("pivot", "block", "ring_block").count().collect()) < 100
    linked = {r["a"] for r in near_duplicates.ring_links(near).collect()}
    assert linked == set(range(200))


@pytest.mark.parametrize("most_segments", [4096, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, most_segments):
    monkeypatch.setattr(passages, "MOST_SEGMENTS", most_segments)
    rng = random.Random(4)
    shared = [text(rng, n) for n in (34, 35, 60)]
    texts = [" ".join([text(rng, rng.randint(0, 60)), rng.choice(shared), text(rng, 20)]) for _ in range(40)]
    docs = documents(spark, [*texts, "ha " * 80, "do re " * 30, text(rng, 200)])
    words = [(r["doc_id"], (r["text"] or "").split()) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in words for i in range(len(w) - 34))
    wanted = []
    for doc_id, own in words:
        gone = {i + j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        wanted.append((doc_id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows_of(passages.remove_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(wanted)


def test_edit_distance_and_found_items(spark):
    def table(item, whole):
        row, best = list(range(len(item) + 1)), len(item)
        for letter in whole:
            new = [0]
            for i, own in enumerate(item, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (own != letter)))
            row, best = new, min(best, new[-1])
        return best

    rng = random.Random(5)
    for _ in range(300):
        item, whole = ("".join(rng.choices("abc", k=k)) for k in (rng.randint(1, 12), rng.randint(0, 25)))
        assert decontaminate.closest_end(item, whole)[0] == table(item, whole)

    item = text(rng, 20)
    slightly, far = item.replace("a", "", 1).upper(), item[::2]
    docs = documents(spark, [f"start {item} end", f"start  {slightly}", far, text(rng, 50)])
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    assert rows_of(decontaminate.find_items(docs, items), "doc_id", "item_id", "errors") == [(0, 1, 0), (0, 1, 0), (1, 1, 1)]


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = documents(spark, ["What  is\nit?", "what is item", "somewhat is it", "what was it"])
    items = spark.createDataFrame([(1, "what is it"), (2, ""), (3, "?!")], "item_id long, text string")
    assert rows_of(decontaminate.find_items(docs, items), "doc_id", "item_id", "item_letters") == [(0, 1, 10), (0, 1, 10)]


def test_fingerprints(spark):
    docs = spark.createDataFrame([(3, "a b c\nsecond"), (2, "a b c\nsecond"), (1, "a b c\nchanged"), (0, None)],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edited(docs).collect()}
    assert rows[3]["fingerprint"] == rows[2]["fingerprint"] != rows[1]["fingerprint"]
    assert rows[3]["near_next"] == 1 > rows[2]["near_next"] > 0
    texts = ["a b c\nsecond", "a b c\nsecond", "a b c\nchanged", ""]
    for i, whole in enumerate(texts):
        half = len(whole) // 2
        wanted = whole[:len(whole) - half] + texts[(i + 1) % 4][:half]
        assert rows[3 - i]["edited_sha256"] == hashlib.sha256(wanted.encode()).hexdigest()
    pair = spark.createDataFrame([(rows[2]["fingerprint"], rows[1]["fingerprint"])], "a string, b string")
    assert pair.select(fingerprints.edited_paragraphs(pair["a"], pair["b"])).first()[0] == [1]


def brute_likeness(one, other):
    """The same tree, piece by piece, in plain Python."""
    def pieces(line):
        found = [""]
        for unit in re.findall(r"[^\s\u3000-\uFFFF]{1,32}\s*|.", line, re.S):
            found[-1] += unit
            if zlib.crc32(unit.encode()) % fingerprints.PIECE_WORDS == 0:
                found.append("")
        return tuple(p for p in found if p)
    a, b = ({pieces(line) for line in text.split("\n")} for text in (one, other))
    same = sum(map(len, a & b))
    rest, other_rest = ({p for line in x - y for p in line} for x, y in ((a, b), (b, a)))
    total = 2 * same + len(rest) + len(other_rest)
    return 1.0 if one == other else min(0.999, 2 * (same + len(rest & other_rest)) / max(1, total))


def test_likeness_of_edited_and_unrelated_texts(spark):
    rng = random.Random(13)
    line, page = text(rng, 3000, line=3000), text(rng, 600)
    letters = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(900))
    other = " ".join(f"{rng.random():.9f}" for _ in range(3000))
    pairs = [(line, "x" + line), (line, line[:9000] + line[9001:]), (letters, "日" + letters), (page, page[300:]),
             (line, other), ("", page), (page, page), ("", "")]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    near = fingerprints.likeness(*(fingerprints.fingerprint(df[c]) for c in "ab"))
    found = [r[0] for r in df.orderBy("i").select(near).collect()]
    assert found == pytest.approx([brute_likeness(*p) for p in pairs])
    assert min(found[:3]) > 0.98 and found[3] > 0.9 and max(found[4:6]) < 0.01 and found[6:] == [1, 1]


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(6)
    notice = "Copy number {} of this report is kept in the town archive"
    plain = [text(rng, 36) for _ in range(30)]
    docs = documents(spark, [f"{p}\n{notice.format(i)}\n{text(rng, 12)}" for i, p in enumerate(plain)] + [plain[0]] * 20)
    rows = lines.drop_recurring_lines(docs).collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() == {*docs.columns, "dropped_lines"}
    for row in rows:
        assert row["dropped_lines"] == (1 if row["doc_id"] < 30 else 0)
        assert "archive" not in (row["text"] or "")


def test_every_line_of_a_shared_footer_goes(spark):
    rng = random.Random(8)
    footer = "Printed by the town office\nAll rights are reserved\nThank you for reading"
    plain = [text(rng, 36) for _ in range(30)]
    held = f"{plain[0]}\n{footer}"
    copies = [held] * 300 + [edited(rng, plain[0], 0.01) + "\n" + footer for _ in range(30)]
    docs = documents(spark, [f"{p}\n{footer}" for p in plain] + copies)
    for row in lines.drop_recurring_lines(docs).where("doc_id < 360").collect():
        assert row["dropped_lines"] == 3 and "reading" not in row["text"]


def test_lines_that_only_near_copies_share_stay(spark):
    rng = random.Random(9)
    letters = str.maketrans("0123456789", "abcdefghij")
    source = text(rng, 240).translate(letters)
    docs = documents(spark, [edited(rng, source, 0.01) for _ in range(40)])
    assert {r["dropped_lines"] for r in lines.drop_recurring_lines(docs).collect()} == {0}


def test_short_lines_with_a_common_opening_stay(spark):
    rng = random.Random(10)
    endings = [" ".join(rng.sample(WORDS, 4)) for _ in range(20)]
    names = rng.sample(WORDS, 20)
    docs = documents(spark, [f"{text(rng, 24)}\nI would like to {e}\nThis page was written by {n} for the town"
                             for e, n in zip(endings, names, strict=True)])
    for row in lines.drop_recurring_lines(docs).where("doc_id < 20").collect():
        assert row["dropped_lines"] == 1 and endings[row["doc_id"]] in row["text"]


def test_quality_is_learned(spark):
    rng = random.Random(7)
    good = [text(rng, rng.randint(20, 80)) for _ in range(300)]
    bad = [" ".join(w + "%%%" for w in text(rng, rng.randint(20, 80)).split()) for _ in range(100)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).where("held_out and doc_id < 400").collect()
    assert sum(r["predicted"] == (r["doc_id"] < 300) for r in rows) >= 0.95 * len(rows)
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_url_rules_and_models(spark):
    cases = {"http://a.org/x": ("a.org", "/x", "org/", "allow"), "http://A.Example.ORG/es/b?c": ("a.example.org", "/es/b", "example.org/es/", "block"),
             "https://x.com/de/1#a/b": ("x.com", "/de/1", "com/de/", "block"), "http://norg/": ("norg", "/", None, None),
             "http://a.org": ("a.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None)}
    learned = [f"http://h{i}.com/{'fr' if i % 2 else 'de'}/{'news' if i % 2 else 'casino'}" for i in range(200)]
    unseen = ["http://q.net/news", "http://q.net/casino"]
    pages = spark.createDataFrame(list(enumerate([*cases, *learned, *unseen])), "page_id long, url string")
    rows = {r["page_id"]: r for r in urls.judge_urls(pages, urls.WEB_RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict or verdict is None
    assert [rows[len(cases) + 200 + i]["verdict"] for i in (0, 1)] == ["allow", "block"]


def test_url_scores_equal_exact_counts(spark):
    rng = random.Random(11)
    kinds = ("{}.org/{}", "{}.com/de/{}", "{}.net/{}")
    found = ["http://" + rng.choice(kinds).format(*("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20))
                                                    for _ in "ab")) for _ in range(900)]
    seen = {"org": Counter(), "com": Counter()}

    def contexts(url):
        for i, letter in enumerate(url):
            yield [("\0" * 5 + url[:i])[len(url[:i]) + 5 - k:] for k in range(6)], letter

    for url in found:
        counts = seen.get(url.split("/")[2].split(".")[1], Counter())
        for before, letter in contexts(url):
            counts.update(before)
            counts.update((b, letter) for b in before)

    def score(url):
        total = 0
        for before, letter in contexts(url):
            for counts, sign in ((seen["org"], 1), (seen["com"], -1)):
                chance = 1 / 256
                for b in before:
                    chance = (counts[b, letter] + urls.WEIGHT * chance) / (counts[b] + urls.WEIGHT)
                total += sign * math.log(chance)
        return total / len(url)

    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    for row in urls.judge_urls(pages, urls.WEB_RULES).collect():
        assert row["score"] == pytest.approx(score(found[row["page_id"]]), abs=1e-6)


def test_no_payload_is_lost_where_a_page_has_several(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "b"), (2, "u", "a")], "page_id long, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(str(tmp_path / "archives"))
    found = spark.read.format("warc").load(str(tmp_path / "archives"))
    assert rows_of(found.fillna(0, ["refers_to"]), "page_id", "record_type", "refers_to", "payload") == [
        (1, "response", 0, b"b"), (1, "revisit", 2, b""), (2, "response", 0, b"a")]
    assert [warc.arrow_uri(u) for u in ("s3a://shelf/a", "hdfs://shelf/a", "/a")] == ["s3://shelf/a", "hdfs://shelf/a", "/a"]


def test_web_archives_round_trip(spark, tmp_path):
    warc.register(spark)
    html = ["<p>é</p>", "same", "same", None, "", "x" * 200_000]
    pages = spark.createDataFrame([(i, f"http://a/{i} \r\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = str(tmp_path / "made")
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    assert rows_of(read, "page_id", "record_type", "refers_to", "payload_bytes") == [
        (0, "response", None, 9), (1, "revisit", 2, 4), (2, "response", None, 4), (3, "revisit", 4, 0),
        (4, "response", None, 0), (5, "response", None, 200_000)]
    kept = {r["page_id"]: bytes(r["payload"]) for r in read.where("record_type = 'response'").collect()}
    assert kept == {0: "<p>é</p>".encode(), 2: b"same", 4: b"", 5: b"x" * 200_000}

    # Archives made elsewhere: plain, and compressed without the length of the data.
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    other = tmp_path / "other"
    other.mkdir()
    (other / "a.warc").write_bytes(record % b"warcinfo" + record % b"response")
    (other / "b.warc.gz").write_bytes(gzip.compress(record % b"warcinfo") + gzip.compress(record % b"response"))
    found = spark.read.format("warc").load(str(other)).where("record_type = 'response'").collect()
    assert [bytes(r["payload"]) for r in found] == [b"hello"] * 2


def test_empty_tables(spark, spec):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (tokens.count_tokens(docs, spec, 1), packing.pack_documents(docs, spec),
                   near_duplicates.group_near_duplicates(docs), fingerprints.compare_with_edited(docs),
                   quality.score_quality(docs, labels), lines.drop_recurring_lines(docs),
                   warc.archive_records(pages), decontaminate.find_items(docs, items),
                   urls.judge_urls(pages, urls.WEB_RULES), passages.remove_repeated_passages(docs)):
        assert result.count() == 0
