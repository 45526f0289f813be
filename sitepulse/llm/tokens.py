"""Token counts of whole texts, with huge texts encoded in overlapping windows.

A byte-level BPE tokenizer splits text into pre-tokens before it merges bytes,
and no pre-token runs from a visible ASCII character into a following blank.
Such a place is a token boundary whatever surrounds it. A huge text is encoded
in windows that overlap; where both windows have a token boundary at such a
place, the left window's tokens up to it and the right window's tokens after it
are exactly those of the whole text. When an overlap holds no common boundary,
the window and its overlap are doubled and encoded again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sitepulse.llm.tables import per_slice, read

WINDOW_BYTES, OVERLAP_BYTES = 1 << 18, 1 << 10
TOKENIZER = "byte_bpe_50k.json"

# The split rule of the byte-level pre-tokenizer.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: visible bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encode texts as the tokenizer file says, without added begin or end tokens.

    Special strings inside a text become their special tokens, as the
    tokenizers library does by default. Files that hold a plain byte-level BPE
    whose merges are in vocabulary order run on tiktoken's faster merge loop;
    for all others every text is encoded in one piece by the tokenizers library.
    """

    def __init__(self, spec: str, window: int = WINDOW_BYTES, overlap: int = OVERLAP_BYTES):
        self.window, self.overlap = window, overlap
        ranks = _merge_ranks(spec := json.loads(spec))
        self.fast = ranks is not None
        if self.fast:
            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            self._bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
            self._special = self._bpe.special_tokens_set
            self._length = np.zeros(self._bpe.n_vocab, np.int64)
            for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
                self._length[i] = len(piece)
        else:
            spec.update(truncation=None, padding=None)
            self._bpe = Tokenizer.from_str(json.dumps(spec))

    def encode(self, text: str) -> np.ndarray:
        """Ids of one whole text as unsigned 32-bit integers."""
        if not self.fast:
            return np.array(self._bpe.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(text) <= self.window:
            return self._bpe.encode_to_numpy(text, allowed_special=self._special)
        return self._spliced(text.encode())

    def _spliced(self, data: bytes) -> np.ndarray:
        window, overlap = self.window, min(self.overlap, self.window // 2)
        done, at = [], 0
        end = _character_start(data, window)
        left = self._window(data, 0, end)
        while end < len(data):
            begin = _character_start(data, max(at, end - overlap))
            after = _character_start(data, begin + window)
            right = self._window(data, begin, after)
            cut = self._common_boundary(data, left, at, right, begin)
            if cut is None:
                window, overlap = 2 * window, 2 * overlap
                end = _character_start(data, at + window)
                left = self._window(data, at, end)
                continue
            i, j, place = cut
            done.append(left[:i])
            left, at, end = right[j:], place, after
            window, overlap = self.window, min(self.overlap, self.window // 2)
        return np.concatenate([*done, left])

    def _window(self, data: bytes, begin: int, end: int) -> np.ndarray:
        return self._bpe.encode_to_numpy(data[begin:end].decode(), allowed_special=self._special)

    def _common_boundary(self, data, left, left_at, right, right_at):
        """The first place that is a boundary in both windows and in any context:
        tokens of ``left`` before it, tokens of ``right`` before it, the place."""
        left_ends = left_at + np.cumsum(self._length[left])
        right_ends = right_at + np.cumsum(self._length[right])
        for place in np.intersect1d(left_ends[:-1], right_ends[:-1]):
            if 33 <= data[place - 1] <= 126 and data[place] in b" \n":
                return (int(np.searchsorted(left_ends, place)) + 1,
                        int(np.searchsorted(right_ends, place)) + 1, int(place))
        return None


def _character_start(data: bytes, at: int) -> int:
    """The nearest start of a character at or before ``at``, or the end of the data."""
    if at >= len(data):
        return len(data)
    while data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes to ids if the file is a plain byte-level BPE that merges in id order."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not spec.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "unk_token", "ignore_merges",
                                                "continuing_subword_prefix", "end_of_word_suffix"))
             and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
             and not any(c.isspace() for t in spec["added_tokens"] for c in t["content"]))
    if not plain:
        return None
    vocab, merges = model["vocab"], model["merges"]
    merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in merges]
    if merged != list(range(256, 256 + len(merges))) or len(vocab) != 256 + len(merges):
        return None
    letters = _byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in vocab.items()}


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The text of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_encoder(spark: SparkSession, spec: str, function: Callable[[Encoder, pa.RecordBatch], pa.RecordBatch]):
    """A ``mapInArrow`` function that builds the encoder once per Python worker.

    The file's text is broadcast: its size is that of a vocabulary, whatever the
    input. A worker keeps the broadcast dictionary between tasks, and so the encoder.
    """
    shared = spark.sparkContext.broadcast({"spec": spec})

    def run(batches):
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = Encoder(kept["spec"])
        yield from per_slice(lambda part: function(kept["encoder"], part))(batches)
    return run


def count_tokens(docs: DataFrame, spec: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``).

    Null and empty texts have no tokens. Repeated rows are counted one by one,
    an empty table gives no rows, and columns other than doc_id and text are ignored.
    """
    def count(encoder: Encoder, part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").fill_null("")
        tokens = np.fromiter((len(encoder.encode(t)) for t in texts.to_pylist()), np.int64, len(texts))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens),
             pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        with_encoder(docs.sparkSession, spec, count),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents against a context of 1,024 tokens."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file(), limit=1024)
