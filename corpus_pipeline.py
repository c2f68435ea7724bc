"""Turn a raw corpus into packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder): what the stage before kept, and the folder
of the input tables. Its result is written as Parquet and read by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista.llm.common import stored, table
from logvista.llm.lines import drop_repeated_lines
from logvista.llm.mixing import mixed_documents
from logvista.llm.packing import pack_pieces, token_pieces
from logvista.llm.quality import keep_good_documents, trusted_ids
from logvista.llm.simhash import first_of_each_group


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose perplexity is too high for their language."""
    return keep_good_documents(docs, trusted_ids(table(spark, folder, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out runs of lines that repeat earlier ones, and count the characters anew."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(docs).withColumn("n_chars", length).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048; copies of a document are packed one by one."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
