"""Tokenize documents and pack them into sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from logvista.llm.common import LOWER, in_small_batches, per_batch, ranked, stored, table

SEQUENCE_TOKENS = 2048
#: Words kept in a worker's memory, half of them in the newer table.
CACHED_WORDS = 300_000
#: Stands between words that are encoded together.
BETWEEN = b"|"
#: Closes a token that ends a word.
WORD_END = "</w>"
#: Marks at a word's end that have ids of their own after a letter or digit.
CLOSING = b".,;:!?*&%$#)"
#: Up to here, all versions of Unicode agree on what is a letter.
SETTLED = "\u052f"

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def lowered(word: bytes) -> str:
    """A word in small letters; one capital becomes a letter and a mark."""
    return word.decode("utf-8", "replace").lower()


class WordEncoder:
    """Token ids of texts, put together from the ids of their words.

    The tokenizer lowers the case and splits at white space, and between letters
    and punctuation, before it merges characters. So a text's ids are its words'
    ids in a row, and each word is encoded once and kept.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        (self.between,) = self._ids(self.tokenizer, BETWEEN)

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
        (encoded,) = tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """Words in neither table; those in the older one move to the newer."""
        unseen = words.difference(self.known)
        again = {w for w in unseen if w in self.older}
        self.known.update((w, self.older[w]) for w in again)
        return unseen - again

    def _keep(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Keep each word's ids, which end before ``ends``; ``gap`` ids stand between words."""
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end + 4 * gap

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words, all of a kind in one call.

        A word of letters only ends where a token does that closes words; small ASCII
        letters need no preparation either. Other words may fall into several parts,
        so a separator stands between them; those that hold it go one by one.
        """
        plain = [w for w in words if w.isalpha() and w.islower()]
        others = words.difference(plain)
        letters = [w for w in others if (text := lowered(w)).isalpha() and max(text) <= SETTLED]
        for tokenizer, own in ((self.plain, plain), (self.tokenizer, letters)):
            if own:
                ids = self._ids(tokenizer, b" ".join(own))
                self._keep(own, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        others.difference_update(letters)
        apart = [w for w in others if BETWEEN not in w]
        if apart:
            ids = self._ids(self.tokenizer, (b" " + BETWEEN + b" ").join(apart))
            self._keep(apart, ids, np.append(np.flatnonzero(ids == self.between), len(ids)), 1)
        for word in others.difference(apart):
            self.known[word] = self._ids(self.tokenizer, word).tobytes()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for null."""
        # Names of special tokens, which hold this mark, are known in their own case only.
        split = [(t if b"<|" in t else t.translate(LOWER)).split() for t in (t or b"" for t in texts)]
        if len(self.known) > CACHED_WORDS // 2:
            self.older, self.known = self.known, {}
        new = self._unknown(set().union(*split))
        ended = {}
        for word in new:
            stem = word.rstrip(CLOSING)
            if len(stem) < len(word) and (stem[-1:].isalnum() or (last := lowered(stem)[-1:]).isalnum() and last <= SETTLED):
                ended[word] = stem, word[len(stem):]
        parts = {part for both in ended.values() for part in both}
        self._learn(self._unknown(parts.union(new.difference(ended))))
        for word, (stem, marks) in ended.items():
            self.known[word] = self.known[stem] + self.known[marks]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Token ids of each document and a closing ``end_id``, cut into pieces of at most ``limit``.

    ``ids`` holds the ids as little-endian unsigned 32-bit numbers. A null or
    empty text gives one piece with the closing id. The tokenizer file must
    exist at the same path on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(),
                            word_encoder(tokenizer_file).encode(batch.column("text").to_pylist()), strict=True):
            ids += end
            rows += [(doc, n, at // 4, min(4 * limit, len(ids) - at) // 4, ids[at:at + 4 * limit])
                     for n, at in enumerate(range(0, len(ids), 4 * limit))]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                               ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return in_small_batches(texts).mapInArrow(per_batch(cut, 200), PIECES)


class OpenLengths:
    """Segment tree over remaining capacities 0..limit that marks those of open bins."""

    def __init__(self, limit: int):
        self.width = 1 << limit.bit_length()
        self.marks = np.zeros(2 * self.width, bool)

    def mark(self, capacity: int, is_open: bool) -> None:
        at = self.width + capacity
        self.marks[at] = is_open
        while at > 1:
            at //= 2
            self.marks[at] = self.marks[2 * at] or self.marks[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """Least marked capacity of at least ``length``."""
        at = self.width + length
        if self.marks[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.marks[at + 1]:
                at += 1
                while at < self.width:
                    at = 2 * at if self.marks[2 * at] else 2 * at + 1
                return at - self.width
            at //= 2
        return None


def packing_plan(counts: dict[int, int], limit: int) -> pd.DataFrame:
    """Best-fit decreasing for ``counts[length]`` items of each length.

    Items of one length are alike, so runs of them are placed in one step: the
    tightest open bins are filled one after the other, each with as many as fit,
    which is what placing them singly does. Row: items ``first``.. of a length go
    ``each`` to a bin, from bin ``bin`` on, the first at ``offset`` in it.
    """
    tree, free, opened, plan = OpenLengths(limit), {}, 0, []

    def release(capacity: int, start: int, bins: int) -> None:
        if capacity and bins:
            free.setdefault(capacity, []).append((start, bins))
            tree.mark(capacity, True)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, start, bins = limit, opened, -(-left // (limit // length))
                opened += bins
            else:
                start, bins = free[capacity].pop()
                if not free[capacity]:
                    tree.mark(capacity, False)
            each = capacity // length
            full = min(bins, left // each)
            rest = left - full * each if full < bins else 0
            plan.append((length, first, each, start, limit - capacity))
            release(capacity - each * length, start, full)
            if rest:
                release(capacity - rest * length, start + full, 1)
            release(capacity, start + full + bool(rest), bins - full - bool(rest))
            first += full * each + rest
            left -= full * each + rest
    return pd.DataFrame(plan, columns=["length", "first", "each", "bin", "offset"])


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces into as few sequences of ``limit`` tokens as best-fit decreasing finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1..limit); all its columns
    are kept, and ``sequence_id`` and ``offset`` (place in the sequence) added.
    The outcome of best fit depends on the number of pieces of each length alone:
    at most ``limit`` counts reach the driver, and the plan made from them tells
    each piece its place by its number among those of its length.
    """
    pieces = pieces.drop("sequence_id", "offset")
    placed = ranked(stored(pieces, "pieces"), ["length"], ["doc_id", "piece"], "__rank")
    counts = {int(r[0]): int(r[1]) for r in placed.groupBy("length").count().collect()}
    plan = packing_plan(counts, limit).sort_values(["length", "first"], ignore_index=True)
    lengths, first, each, bins, offset = (plan[c].to_numpy(np.int64) for c in ("length", "first", "each", "bin", "offset"))
    begins = np.searchsorted(lengths, np.arange(limit + 2))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame.pop("__rank").to_numpy()
            at = np.empty(len(frame), np.int64)
            for one in np.unique(length):
                own = length == one
                low, high = begins[one], begins[one + 1]
                at[own] = low + np.searchsorted(first[low:high], rank[own], "right") - 1
            within = rank - first[at]
            frame["sequence_id"] = bins[at] + within // each[at]
            frame["offset"] = offset[at] + within % each[at] * length
            yield frame

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return placed.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
