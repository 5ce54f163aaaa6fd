"""Prepare documents for training: drop junk, near copies, repeated passages and benchmark text, then encode.

Each stage reads what the one before has kept. All but the last return the
columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormdesk.llm import byte_pairs, contamination, quality, repeats, simhash
from stormdesk.llm.frames import table, unused
from stormdesk.sources import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose lines are mostly good, as learned from the labels."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ by three bits at most."""
    return simhash.keep_first(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that stand in more than one place."""
    counts = {name: unused(docs, name) for name in ("n_words", "n_removed")}
    return repeats.remove_repeats(docs, **counts).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return contamination.remove_contaminated_documents(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and a digest of the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_pairs.encode_and_decode(docs, ranks, decoded="_decoded")
    return decoded.withColumn("decoded_sha256", F.sha2("_decoded", 256)).drop("_decoded")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared workspace before the next stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store.write_version(stage(spark, docs, sf_dir), spark, "corpus", by_day=False)
    return docs
