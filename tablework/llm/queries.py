"""Queries that run each operator on the full tables in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.tables import read_table
from tablework.llm.bpe import Vocabulary, read_ranks, with_token_ids
from tablework.llm.frames import repartition_if_small, utf8
from tablework.llm.language_id import fit_language_id, with_language
from tablework.llm.language_model import fit_language_model, score_texts
from tablework.llm.licences import builtin_catalogue, scan_licences
from tablework.llm.mixing import with_schedule
from tablework.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from tablework.llm.neighbours import build_index, calibrate, find_nearest_neighbours
from tablework.llm.repeats import with_repeats_removed
from tablework.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Minimum probability at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.7

# DuckDB SQL equivalent of the count-based columns of `language_model_scores`.
UNIGRAM_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the one fold of `n_folds` that is excluded from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    n_bytes = F.length(utf8()).cast("long")
    return with_repeats_removed(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded bytes."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    return with_token_ids(docs, Vocabulary.of(read_ranks()), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities from a language model and unigram baseline fitted on 80% of the data."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out(5)), read_ranks())
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(5),
        "n_tokens",
        "n_known",
        F.lit(model.word_counts.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "n_subwords",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the most restrictive terms among them."""
    scans = scan_licences(read_documents(spark, data_dir), builtin_catalogue(spark))
    licences = F.nullif(F.array_join("licences", " AND "), F.lit("")).alias("licences")
    return scans.select(
        "doc_id",
        "canonical_sha256",
        licences,
        "terms",
        F.size("matches").alias("n_matches"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels in `data_dir`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out(3))
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = with_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(3), F.col("toxicity").alias("score"), predicted
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 neighbours by inner product of each id divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return find_nearest_neighbours(index, queries, 20, calibrate(index, queries, 20))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    predictions = with_language(docs, fit_language_id(docs.filter(~is_held_out(3))))
    prediction_cols = F.col("language").alias("lang_pred"), F.col(
        "language_confidence"
    ).alias("score")
    return predictions.select("doc_id", is_held_out(3), *prediction_cols)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilaritySettings(threshold=0.85)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights each source by the square root of its size."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", "text", F.length("text").alias("n_chars")
    )
    return with_schedule(docs).drop("text")
