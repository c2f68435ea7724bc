"""Align the tokens of two tokenizers, and count which token ids go together in a corpus.

The first tokenizer works on bytes, the second on pieces that fall back to bytes. Both
see a space before the text. Two tokens are linked if their bytes overlap.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logvista.llm.common import stored, table

#: The second tokenizer writes a space like this.
SPACE = "▁"
#: A space beside other white space, or at an end of the text: words can't be told apart there.
ODD_SPACE = r"(^ )|( $)|([\s\v\x1c-\x1f\x{85}\p{Z}] )|( [\s\v\x1c-\x1f\x{85}\p{Z}])"
#: Bytes of text that are aligned at once.
SLICE_BYTES = 1 << 23
#: Distinct words that are encoded in one call; the tokenizers need much memory for each token.
ENCODED_WORDS = 10_000
#: Pairs that a task gathers before it adds them up.
HELD_PAIRS = 1 << 22
#: Distinct pairs are dealt into so many shards, each with a hash function of its own.
SHARDS = 64
#: So many vectors of counts are added at once.
FAN_IN = 32
#: The second pass takes so many bytes of counts to the workers at once.
TABLE_BYTES = 1 << 27
#: Places for each key that still needs one.
ROOM = 1.5

TABLE = "shard int, sizes array<long>, words binary, keys binary"
VECTOR = "shard int, branch long, counts binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit keys, differently for every seed."""
    x = (keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class PerfectHash:
    """Numbers the keys of one or several shards from 0 without gaps, in about three bits for each.

    On every level, the keys that are left are thrown into some places; those alone at
    theirs stay, and the others go on to the next level. A key's number is that of its place among
    the taken ones. ``starts`` and ``sizes`` have a row for each level and a column for each shard.
    """

    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    def __post_init__(self):
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """A function for distinct keys."""
        sizes, words = [], []
        while len(keys):
            size = 64 * -(-int(ROOM * len(keys)) // 64)
            place = _mixed(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls.joined([np.array(sizes, np.int64)], [np.concatenate(words) if words else np.empty(0, np.uint64)])

    @classmethod
    def joined(cls, sizes: list[np.ndarray], words: list[np.ndarray]) -> PerfectHash:
        """One function for several shards; each shard's keys are numbered after those of the shards before."""
        levels = max(map(len, sizes), default=0)
        first = 64 * np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        starts, room = np.zeros((2, levels, len(sizes)), np.int64)
        for shard, own in enumerate(sizes):
            room[:len(own), shard] = own
            starts[:len(own), shard] = first[shard] + np.cumsum(own) - own
        return cls(starts, np.maximum(room, 1), np.concatenate([np.empty(0, np.uint64), *words]))

    def number(self, keys: np.ndarray, shard: np.ndarray | int = 0) -> np.ndarray:
        """Numbers of the keys; a key that the function wasn't made for gets any number."""
        shard = np.broadcast_to(shard, keys.shape)
        numbers, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(len(self.sizes)):
            own = shard[left]
            place = self.starts[level, own] + (_mixed(keys[left], level) % self.sizes[level, own].astype(np.uint64)).astype(np.int64)
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            numbers[left] = self.before[place >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            left = left[(word >> bit) & np.uint64(1) == 0]
            if not len(left):
                break
        return numbers


def shard_of(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 20) % np.uint64(SHARDS)).astype(np.int32)


@dataclass
class Aligned:
    """The aligned tokens of a slice of documents.

    Documents are made of units (words, mostly), each of which is aligned once. ``documents``
    are the positions of those that have tokens; ``units`` lists their units in a row, and
    ``starts`` where each document's begin. The other arrays describe the units.
    """

    documents: np.ndarray
    starts: np.ndarray
    units: np.ndarray
    tokens_a: np.ndarray
    tokens_b: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    pairs: np.ndarray
    spelled: pa.Array | None

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums over the units of each document."""
        return np.add.reduceat(values[self.units], self.starts) if len(self.starts) else np.empty(0, np.int64)

    def per_unit(self, values: np.ndarray) -> np.ndarray:
        """Sums over the links of each unit."""
        whole = np.concatenate([[0], np.cumsum(values)])
        ends = np.cumsum(self.links)
        return whole[ends] - whole[ends - self.links]

    def group_texts(self) -> Iterator[str]:
        """The groups of each document."""
        edges = np.append(self.starts, len(self.units))
        for start in range(0, len(self.starts), 64):
            own = edges[start:start + 65]
            parts = self.spelled.take(pa.array(self.units[own[0]:own[-1]]))
            lists = pa.LargeListArray.from_arrays(own - own[0], parts)
            yield from pc.binary_join(lists, pa.scalar(";", pa.large_string())).to_pylist()


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True
        self.piecewise = SentencePieceProcessor(model_file=piece_file)
        vocabulary = self.bytewise.get_vocab()
        self.length_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.length_a[list(vocabulary.values())] = list(map(len, vocabulary))  # a character stands for a byte
        ids = range(self.piecewise.get_piece_size())
        pieces = [self.piecewise.id_to_piece(i) for i in ids]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.piecewise.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in zip(ids, pieces)]
        self.length_b = np.array(list(map(len, self.bytes_b)))
        #: Whether no piece goes on behind a space, so that texts can be cut into words.
        self.has_words = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        numbers = [str(i) for i in range(max(len(self.length_a), len(ids)))]
        self.numbers = pa.array([mark + n for mark in ("", ";", ",", "|") for n in numbers], pa.large_string())
        self.count = len(numbers)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by both tokenizers, or None if the tokens' bytes don't give the text with a space before it."""
        (a,) = self.bytewise.encode_batch_fast([" " + text], add_special_tokens=False)
        a, b = np.array(a.ids, np.int64), self.piecewise.encode(text)
        whole = (" " + text).encode()
        if self.length_a[a].sum() != len(whole) or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        return a, np.array(b, np.int64)

    def align(self, texts: pa.Array, spell: bool = True) -> Aligned:
        """Align a slice of documents; ``spell`` also gives the groups as text. Null and empty texts, and those that can't be told from their tokens, have none."""
        texts = pc.fill_null(texts, "")
        full = pc.and_(pc.not_equal(texts, ""), pc.invert(pc.match_substring(texts, SPACE))).to_numpy(zero_copy_only=False)
        odd = pc.match_substring_regex(texts, ODD_SPACE).to_numpy(zero_copy_only=False) | (not self.has_words)
        in_words = np.flatnonzero(full & ~odd)
        words = pc.split_pattern(texts.take(pa.array(in_words)), " ")
        distinct = words.flatten().dictionary_encode()
        parts = distinct.dictionary.to_pylist()
        together = [self.encode(" ".join(parts[i:i + ENCODED_WORDS])) for i in range(0, len(parts), ENCODED_WORDS)]
        if any(ids is None for ids in together):
            together = []
        if not together:
            in_words, parts, words = in_words[:0], [], words.slice(0, 0)
        alone = np.setdiff1d(np.flatnonzero(full), in_words)
        encoded = {i: ids for i in alone.tolist() if (ids := self.encode(texts[i].as_py()))}
        lengths = [len(p.encode()) + 1 for p in parts] + [int(self.length_a[a].sum()) for a, _ in encoded.values()]
        both = [*together, *encoded.values()]
        a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*both, strict=True) if both else ([], [])))
        counts = np.diff(words.offsets.to_numpy())
        sizes = np.concatenate([counts, np.ones(len(encoded), np.int64)])
        units = np.concatenate([distinct.indices.to_numpy()[:counts.sum()], len(parts) + np.arange(len(encoded))])
        return Aligned(np.concatenate([in_words, np.array(list(encoded), np.int64)]), np.cumsum(sizes) - sizes, units,
                       *self._units(a, b, np.cumsum(lengths, dtype=np.int64), spell))

    def _units(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray, spell: bool) -> tuple:
        """Tokens, groups, links, pairs and groups in text of units whose bytes end at ``ends``."""
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # Between two neighbouring ends of tokens, one token of each kind overlaps another.
        cuts, shared = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        pairs = a[np.searchsorted(end_a, cuts)] << 32 | b[np.searchsorted(end_b, cuts)]
        upto_a, upto_b, groups, links = (np.searchsorted(x, ends, "right") for x in (end_a, end_b, shared, cuts))

        each = [np.diff(x, prepend=0) for x in (upto_a, upto_b, groups, links)]
        return *each, pairs, self._spelled(a, b, end_a, end_b, shared, upto_a, upto_b) if spell else None

    def _spelled(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, shared: np.ndarray,
                 upto_a: np.ndarray, upto_b: np.ndarray) -> pa.Array:
        """The groups of each unit in text; ``shared`` are the places where tokens of both kinds end."""
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        before_b = np.searchsorted(end_b, shared, "right") - np.bincount(group_b, minlength=len(shared))
        numbers = np.empty(len(a) + len(b), np.int32)
        first_a, first_b = (np.searchsorted(group, np.arange(len(shared))) for group in (group_a, group_b))
        mark = np.full(len(a), 2, np.int32)
        mark[first_a] = 1
        mark[np.concatenate([[0], upto_a[:-1]]) if len(upto_a) else []] = 0
        numbers[np.arange(len(a)) + before_b[group_a]] = mark * self.count + a
        mark = np.full(len(b), 2, np.int32)
        mark[first_b] = 3
        numbers[np.arange(len(b)) + np.searchsorted(end_a, shared, "right")[group_b]] = mark * self.count + b
        tokens = pa.LargeListArray.from_arrays(np.concatenate([[0], upto_a + upto_b]), self.numbers.take(pa.array(numbers)))
        return pc.binary_join(tokens, pa.scalar("", pa.large_string()))


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner, kept from one task to the next."""
    return Aligner(byte_file, piece_file)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of a bounded size, but for single texts beyond it."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sums of their counts."""
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return distinct, total


def partial_counts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How often each pair of ids is linked, as far as one task has seen: ``shard``, ``branch``, ``pair``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for part in _slices(batches):
            found = aligner(byte_file, piece_file).align(part.column("text"), spell=False)
            pairs.append(found.pairs)
            counts.append(np.repeat(np.bincount(found.units, minlength=len(found.links)), found.links))
            if sum(map(len, pairs)) > HELD_PAIRS:
                pairs, counts = ([x] for x in _added(pairs, counts))
        pair, n = _added(pairs, counts)
        branch = np.full(len(pair), TaskContext.get().partitionId() // FAN_IN)
        yield pa.record_batch([pa.array(c) for c in (shard_of(pair), branch, pair, n)], ["shard", "branch", "pair", "n"])

    return docs.select("text").mapInArrow(count, "shard int, branch long, pair long, n long")


def _function(pairs: pa.Table) -> pa.Table:
    """A hash function for the distinct pairs of a shard, and these in its order."""
    keys = pairs.column("pair").to_numpy()
    own = PerfectHash.of(keys)
    ordered = np.empty(len(keys), np.int64)
    ordered[own.number(keys)] = keys
    return pa.table({"shard": pairs.column("shard")[:1], "sizes": pa.array([own.sizes[:, 0]], pa.list_(pa.int64())),
                     "words": [own.words.tobytes()], "keys": [ordered.tobytes()]})


def _vector(partial: pa.Table, functions: pa.Table) -> pa.Table:
    """Counts of a shard's pairs from a few tasks, as a dense vector in the order of the hash."""
    (own,) = functions.to_pylist()
    total = np.zeros(len(own["keys"]) // 8, np.int64)
    number = PerfectHash.joined([np.array(own["sizes"])], [np.frombuffer(own["words"], np.uint64)]).number(partial.column("pair").to_numpy())
    np.add.at(total, number, partial.column("n").to_numpy())
    return pa.table({"shard": partial.column("shard")[:1], "branch": partial.column("branch")[:1], "counts": [total.tobytes()]})


def _sum(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors.column("counts"))
    return pa.table({"shard": vectors.column("shard")[:1], "branch": vectors.column("branch")[:1], "counts": [total.tobytes()]})


def count_pairs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Links of each pair of ids in the whole corpus, a row for each shard of pairs.

    A minimal perfect hash numbers the distinct pairs of a shard. Counts are dense vectors in
    that order; vectors of a few tasks each are added, then a few of these sums, and
    so on, so that no group grows with the corpus. Columns: ``shard``, the hash function (``sizes``,
    ``words``), ``keys`` (to verify what it finds) and ``counts``.
    """
    partial = stored(partial_counts(docs, byte_file, piece_file), "pairs")
    functions = stored(partial.select("shard", "pair").distinct().groupBy("shard").applyInArrow(_function, TABLE), "pair-hashes")
    needed = (partial.select("shard", F.col("branch").alias("of_branch")).distinct().join(functions, "shard")
              .select(F.col("shard").alias("of_shard"), "of_branch", "sizes", "words", "keys"))
    sums = partial.groupBy("shard", "branch").cogroup(needed.groupBy("of_shard", "of_branch")).applyInArrow(_vector, VECTOR)
    branches = 1 + (partial.agg(F.max("branch")).first()[0] or 0)
    while branches > 1:
        branches = -(-branches // FAN_IN)
        sums = sums.withColumn("branch", F.floor(F.col("branch") / FAN_IN)).groupBy("shard", "branch").applyInArrow(_sum, VECTOR)
    return stored(functions.join(sums.drop("branch"), "shard"), "pair-counts")


@dataclass
class PairCounts:
    """Counts of the pairs of some shards, for the second pass."""

    numbers: PerfectHash
    slots: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: list) -> PairCounts:
        slots = np.full(SHARDS, -1)
        slots[[r.shard for r in rows]] = np.arange(len(rows))
        words = [np.frombuffer(r.words, np.uint64) for r in rows]
        keys, counts = (np.frombuffer(b"".join(r[c] for r in rows), np.int64) for c in ("keys", "counts"))
        return cls(PerfectHash.joined([np.array(r.sizes) for r in rows], words), slots, keys, counts)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of the pairs; 0 for those of other shards."""
        slot = self.slots[shard_of(pairs)]
        own = np.flatnonzero(slot >= 0)
        number = self.numbers.number(pairs[own], slot[own])
        if (self.keys[number] != pairs[own]).any():
            raise RuntimeError("a pair of tokens wasn't there when pairs were counted; did the documents change?")
        found = np.zeros(len(pairs), np.int64)
        found[own] = self.counts[number]
        return found


def _highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Highest count of each id of the second tokenizer in a shard."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["keys"], np.int64) & 0xFFFFFFFF
            most = np.zeros(ids.max() + 1, np.int64)
            np.maximum.at(most, ids, np.frombuffer(row["counts"], np.int64))
            yield pa.record_batch([pa.array(np.flatnonzero(most)), pa.array(most[most > 0])], ["id", "n"])


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, groups: Callable[[str], str] = str,
                    table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Align every document's tokens, and tell how usual its links are in the corpus.

    Returns ``doc_id``, the numbers of tokens by either tokenizer (``n_a``, ``n_b``), of ``n_groups``
    (cut where tokens of both end) and ``n_links``, ``n_best`` (links that are the most
    frequent of the corpus for their second id), ``count_sum`` (the links' counts in the corpus added up)
    and ``groups``: the ids in order, as ``a1,a2|b1;a3|b2``, passed through the function given.

    The first pass counts pairs (``count_pairs``), the second aligns the documents again
    and looks the counts up. If the table of counts is larger than ``table_bytes``, there are
    several second passes, each with a part of the table.

    Null and empty texts, and texts that the tokens' bytes don't reproduce, have no tokens: all
    numbers are 0 and ``groups`` is empty. Special tokens in a text are plain text. Rows that repeat an id
    stay. The tokenizer files must exist at the same paths on every executor.
    """
    rows = count_pairs(docs, byte_file, piece_file)
    # No more rows than the second tokenizer has ids.
    highest = rows.select("keys", "counts").mapInArrow(_highest, "id long, n long").groupBy("id").agg(F.max("n").alias("n")).collect()
    most = np.zeros(1 + max((r.id for r in highest), default=0), np.int64)
    most[[r.id for r in highest]] = [r.n for r in highest]
    sizes = sorted((r.shard, r.bytes) for r in rows.select("shard", (2 * F.octet_length("keys")).alias("bytes")).collect())
    rounds, room = [[]], table_bytes
    for shard, size in sizes:
        if rounds[-1] and size > room:
            rounds.append([])
            room = table_bytes
        rounds[-1].append(shard)
        room -= size

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    schema = ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in names)

    def second_pass(shards: list[int]) -> DataFrame:
        counts = PairCounts.of(rows.where(F.col("shard").isin(shards)).orderBy("shard").collect())

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches):
                found = aligner(byte_file, piece_file).align(part.column("text"))
                usual = counts.find(found.pairs)
                best = (usual > 0) & (usual == most[found.pairs & 0xFFFFFFFF]) if len(usual) else usual
                numbers = np.zeros((6, part.num_rows), np.int64)
                per_unit = (found.tokens_a, found.tokens_b, found.groups, found.links, found.per_unit(best), found.per_unit(usual))
                numbers[:, found.documents] = [found.per_document(values) for values in per_unit]
                texts = np.full(part.num_rows, "", object)
                texts[found.documents] = [groups(text) for text in found.group_texts()]
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, numbers[:4]), pa.array(texts, pa.string()),
                                       *map(pa.array, numbers[4:])], names)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, schema)

    parts = [second_pass(shards) for shards in rounds]
    if len(parts) == 1:
        return parts[0]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    # Equal rows have equal sums, so each gets its share.
    sums = [F.sum(name).alias(name) for name in names[6:]]
    copies = F.explode(F.sequence(F.lit(1), (F.col("rows") / len(parts)).cast("int")))
    return (whole.groupBy(*names[:6]).agg(*sums, F.count("*").alias("rows")).select("*", copies)
            .select(*names[:6], *[F.expr(f"{name} div (rows div {len(parts)})").alias(name) for name in names[6:]]))


def align_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all ``documents``, with a hash of the groups."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_documents(table(spark, folder, "documents"), *files, groups=lambda text: sha256(text.encode()).hexdigest())
    return aligned.withColumnRenamed("groups", "groups_sha256")
