"""Five-stage pipeline that converts raw documents to token IDs for training.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py <data folder> <new output folder>

Each stage is a function of `(spark, docs, sf_dir)`. Its output is materialized as Parquet on shared storage
and read back as the next stage's `docs`, so losing an executor only requires recomputing part of one stage.
All stages except the last preserve their input columns. Every stage handles nulls in any column, duplicate
rows and empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.bpe import Vocabulary, read_ranks, with_token_ids
from tablework.llm.mixing import mix_documents
from tablework.llm.near_duplicates import drop_near_duplicates
from tablework.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    read_documents,
)
from tablework.llm.repeats import remove_repeats
from tablework.llm.toxicity import drop_toxic
from tablework.session import build_session
from tablework.sources.parquet import has_file_metadata, with_position
from tablework.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring. A document is dropped only if this removes all of its text."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, downsampling the large ones."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` and check that they decode back to the original text.

    `position` is the document's 1-based index in file order, which matches the mixing order. It is null for
    rows that are not read directly from files.
    """
    text_df = docs.select("doc_id", "lang", "source", "text")
    null_position = F.lit(None).cast("long").alias("position")
    indexed_df = (
        with_position(text_df, "position")
        if has_file_metadata(text_df)
        else text_df.select(null_position, "*")
    )
    return with_token_ids(
        indexed_df, Vocabulary.of(read_ranks()), round_trip=True
    ).select(
        "doc_id",
        "position",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
