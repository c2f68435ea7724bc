"""Keep documents whose perplexity under a model of trusted text is ordinary for their language."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from logvista.llm.common import (LOWER, beside_text, in_small_batches, stored, stored_by_key, stored_meanwhile,
                                 table)

#: Share of a language's trusted documents that the perplexity threshold lets pass.
TRUSTED_QUANTILE = 0.99
#: One trusted document in so many trains nothing and sets the threshold instead.
HELD_OUT = 8
#: A text's mean surprise is taken together with so many words of its language's usual surprise.
PRIOR_WORDS = 20
#: What stands before the first word of a pair that is a single word, before a text and after it.
NONE, START, END = 0, 1, 2
#: Word pairs of training texts are counted in slices of about so many bytes.
SLICE_BYTES = 1 << 22
#: Documents meet the model in so many parts, one after the other, so that disk is needed for one part's word pairs.
PARTS = 8
#: Trusted texts are picked, and the model is built, in so many parts.
BUILD_PARTS = 4


def word_codes(text: bytes | None) -> np.ndarray:
    """32-bit hashes of a text's lower-cased words, with the marks before and after it."""
    words = (text or b"").translate(LOWER).split()
    codes = np.empty(len(words) + 2, np.int64)
    codes[1:-1] = np.fromiter(map(xxh32_intdigest, words), np.int64, len(words))
    np.maximum(codes, END + 1, out=codes)
    codes[0], codes[-1] = START, END
    return codes


def word_pairs(codes: np.ndarray) -> np.ndarray:
    """Each word together with the one before: two hashes in one number."""
    return (codes[:-1] << 32) | codes[1:]


def in_parts(rows: DataFrame, by: str, parts: int) -> list[DataFrame]:
    """Deal rows to so many tables by a column's hash."""
    return [rows.where(F.pmod(F.xxhash64(by), F.lit(parts)) == i) for i in range(parts)]


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each word pair occurs: ``code`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i, text in enumerate(batch.column("text").to_pylist(), 1):
                held.append(word_pairs(word_codes(text)))
                size += len(text or b"")
                if size >= SLICE_BYTES or i == batch.num_rows:
                    codes, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pa.record_batch([pa.array(codes), pa.array(n, pa.int64())], ["code", "n"])
                    held, size = [], 0

    return (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off each count ``n``.

    Counts of one, two and more lose a discount each, estimated from how many rows have
    counts of one to four.
    """
    k = [0, *counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()]
    y = k[1] / (k[1] + 2 * k[2]) if k[1] + k[2] else 0.5
    one, two, more = (min(i - 0.01, max(0.01, i - (i + 1) * y * k[i + 1] / k[i] if k[i] else i / 2)) for i in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def kneser_ney_model(pairs: DataFrame) -> tuple[DataFrame, float]:
    """Interpolated modified Kneser-Ney model of words given the word before, from the counts of pairs.

    The log-probability of a text is a sum over its words and pairs: each word brings the
    returned number (that of an unknown word), and each word and pair found in the
    returned table its ``gain``. A word's gain holds its own probability and the weight that it leaves, as
    the word before, to pairs never seen; a pair's gain is what having seen it adds. A word's ``code`` is
    that of a pair with nothing before.
    """
    first, second = F.shiftrightunsigned("code", 32), F.col("code").bitwiseAND(F.lit(0xFFFFFFFF))
    lost = _discount(pairs)
    before = stored(pairs.groupBy(first.alias("before")).agg(F.sum("n").alias("seen"), F.sum(lost).alias("left")), "before")
    words = stored(pairs.groupBy(second.alias("word")).agg(F.count("*").alias("n")), "words")
    taken = _discount(words)
    total, spare, known = words.agg(F.sum("n"), F.sum(taken), F.count("*")).first()
    unknown = spare / total / (known + 1) if known else 1.0
    words = words.select("word", ((F.col("n") - taken) / F.lit(total or 1) + unknown).alias("p"))
    single = words.join(before, F.col("word") == F.col("before"), "full").select(
        F.coalesce("word", "before").alias("code"),
        (F.coalesce(F.log(F.col("p") / unknown), F.lit(0.0)) + F.coalesce(F.log(F.col("left") / F.col("seen")), F.lit(0.0))).alias("gain"))
    # Few and short columns: these joins move every pair.
    double = [part.join(beside_text(words), second == F.col("word")).select("code", ((F.col("n") - lost) / F.col("p")).cast("float").alias("over"))
              .join(beside_text(before.select("before", "left")), first == F.col("before"))
              .select("code", F.log1p(F.col("over") / F.col("left")).alias("gain")) for part in in_parts(pairs, "code", BUILD_PARTS)]
    gains = [part.select("code", F.col("gain").cast("float").alias("gain")) for part in (single, *double)]
    return stored_by_key(gains, "code", "model"), float(np.log(unknown))


def text_grams(texts: DataFrame) -> DataFrame:
    """The distinct words and word pairs of each text: ``key`` (the text's), ``code`` and ``n``."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, held, size = [], [], 0
            for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()), 1):
                words = word_codes(text)
                held.append(np.unique(np.concatenate([words, word_pairs(words)]), return_counts=True))
                keys.append(key)
                size += len(words)
                if size >= SLICE_BYTES >> 4 or i == batch.num_rows:
                    codes, n = (np.concatenate(part) for part in zip(*held))
                    yield pa.record_batch([pa.array(np.repeat(keys, [len(c) for c, _ in held])), pa.array(codes),
                                           pa.array(n, pa.int32(), safe=False)], ["key", "code", "n"])
                    keys, held, size = [], [], 0

    return in_small_batches(texts).mapInArrow(step, "key long, code long, n int")


def text_key(text: str = "text") -> Column:
    """What tells texts apart: copies have one score."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def surprise(docs: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """Words (``size``) and negative log-likelihood (``nats``) of each distinct text, by its ``key``.

    Joins the words and pairs of every text with the model. Both are dealt by word pair, so neither has
    to fit into a task; the model is stored that way, so only the texts' pairs are shuffled.
    """
    texts = docs.select(text_key().alias("key"), F.col("text").cast("binary").alias("text"))
    word = F.col("code").bitwiseAND(F.lit(0xFFFFFFFF))
    is_pair = F.shiftrightunsigned("code", 32) != NONE
    sums = [F.sum(F.col("n") * F.coalesce("gain", F.lit(0.0))).alias("gain"), F.sum(F.when(is_pair, F.col("n"))).alias("words"),
            F.sum(F.when(is_pair & (word == END), F.col("n"))).alias("copies")]

    def part(i: int) -> DataFrame:
        grams = text_grams(texts.where(F.pmod("key", F.lit(PARTS)) == i))
        return stored(grams.join(beside_text(model), "code", "left").groupBy("key").agg(*sums).select(
            "key", (F.col("words") / F.col("copies") - 1).cast("long").alias("size"),
            (-(F.col("gain") + F.col("words") * unknown) / F.col("copies")).alias("nats")), "surprise")

    return reduce(DataFrame.union, map(part, range(PARTS)))


def _perplexity(usual: Column) -> Column:
    return F.exp((F.col("nats") + PRIOR_WORDS * usual) / (F.col("size") + 1 + PRIOR_WORDS))


def judged_documents(docs: DataFrame, trusted: DataFrame, quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """Train on trusted documents and compare every document with the perplexity limit of its language.

    ``trusted`` lists the ids of documents whose text trains the model, however
    many; an eighth of them is held out, since a text looks too ordinary to a model
    that it trained. A document is good if its perplexity (per word) is at most the
    given quantile of the held-out documents of its language; a language without
    any takes the quantile of all held-out ones. Short texts vary a
    lot, so their mean is drawn towards the usual value of the language. Null texts and those
    without words say nothing and pass; so does everything when nothing is trusted.

    Returns ``doc_id``, ``lang``, ``key`` (of the text), ``perplexity``, ``threshold`` and ``kept``.
    """
    docs = in_small_batches(docs)
    trusted = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    is_trusted = F.col("doc_id") == F.col("trusted_id")
    held_out = F.pmod(F.xxhash64("trusted_id"), F.lit(HELD_OUT)) == 0
    training = [part.join(beside_text(trusted.where(~held_out)), is_trusted, "left_semi")
                for part in in_parts(docs.select("doc_id", "text"), "doc_id", BUILD_PARTS)]
    with ExitStack() as until_trained:
        with stored_meanwhile(training, "trusted") as text:
            pairs = until_trained.enter_context(stored_meanwhile([pair_counts(text)], "pairs"))
        model, unknown = kneser_ney_model(pairs)
    scores = stored(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text_key().alias("key"))
                    .join(surprise(docs, model, unknown), "key"), "scores")
    known = stored(scores.join(trusted.where(held_out), is_trusted, "left_semi"), "known")
    usual = F.sum("nats") / F.sum(F.col("size") + 1)
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    means = known.groupBy(F.col("lang").alias("of")).agg(usual.alias("usual"))
    same = F.col("lang").eqNullSafe(F.col("of"))
    ordinary = known.join(F.broadcast(means), same).withColumn("perplexity", _perplexity(F.col("usual")))
    limits = stored(ordinary.groupBy("of").agg(F.first("usual").alias("usual"), limit.alias("limit")), "limits")
    overall = known.agg(usual.alias("all_usual")).join(ordinary.agg(limit.alias("all_limit")))
    return (scores.join(F.broadcast(limits), same, "left").join(F.broadcast(stored(overall, "overall")))
            .withColumn("perplexity", _perplexity(F.coalesce("usual", "all_usual", F.lit(0.0))))
            .withColumn("threshold", F.coalesce("limit", "all_limit"))
            .withColumn("kept", F.coalesce((F.col("perplexity") <= F.col("threshold")) | (F.col("size") == 0), F.lit(True)))
            .select("doc_id", "lang", "key", "perplexity", "threshold", "kept"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without those whose perplexity is too high for their language."""
    good = judged_documents(docs, trusted).where("kept").select(F.col("key").alias("__key"), F.col("lang").alias("__lang")).distinct()
    same = (text_key() == F.col("__key")) & F.col("lang").cast("string").eqNullSafe(F.col("__lang"))
    return docs.join(beside_text(good), same, "left_semi")


def keep_good_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the ``documents`` that the quality model keeps, with perplexity and limit."""
    judged = judged_documents(table(spark, folder, "documents"), trusted_ids(table(spark, folder, "labels")))
    return judged.where("kept").select("doc_id", "lang", "perplexity", "threshold", "kept")
