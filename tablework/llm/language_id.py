"""Two-stage language identification: predict the language family, then the language within that family.

Each stage uses one-versus-one voting among linear SVMs over hashed byte n-grams of the full text. The classifier
for two similar languages is trained on only those two, so it learns just the features that distinguish them.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.hashing import deterministic_uniform
from tablework.llm.frames import (
    broadcast_if_small,
    repartition_if_small,
    utf8,
    with_arrow_columns,
)
from tablework.llm.svm import OneVersusOne, apply_platt_scaling, fit_svm
from tablework.operators.ordering import top_rows_per_group
from tablework.sources.local import create_local_dataframe
from tablework.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
FAMILIES = {
    "austronesian": "id jv mg ms su tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
# N-grams of 2, 3 and 4 bytes are masked out of one 32-bit word, and each length has its own multiplicative hash.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA6B], [0xC2B2AE35]], np.uint32
)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_BLOCK_BYTES, _BLOCK_TEXTS = 1 << 16, 256


@dataclass(frozen=True)
class LanguageIdTrainingConfig:
    """Training settings. Each SVM is fitted on at most `sample_rows` documents per class, with `cost` as the margin
    violation penalty. `families` lists language codes by family; unlisted languages form the "other" family.
    """

    sample_rows: int = 1000
    cost: float = 2.0
    families: Mapping[str, str] = field(default_factory=FAMILIES.copy)
    seed: int = 0

    def family_of(self, language: str) -> str:
        code = re.split("[-_]", language.lower())[0]
        return next(
            (
                family
                for family, codes in self.families.items()
                if code in codes.split()
            ),
            "other",
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical classifier: `families` predicts the family, and `languages` holds one classifier per family."""

    families: OneVersusOne
    languages: list[OneVersusOne]

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> dict:
        language = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        valid_indices = np.flatnonzero(has_letter) if self.languages else []
        for start in range(0, len(valid_indices), _BLOCK_TEXTS):
            batch_indices = valid_indices[start : start + _BLOCK_TEXTS]
            features = extract_ngram_features(texts.take(batch_indices).to_pylist())
            family_ids, confidence[batch_indices] = self.families.predict(features)
            for family_id in np.unique(family_ids):
                classifier = self.languages[family_id]
                in_family = family_ids == family_id
                predictions, probabilities = classifier.predict(features[in_family])
                language[batch_indices[in_family]] = np.array(
                    classifier.classes, object
                )[predictions]
                confidence[batch_indices[in_family]] *= probabilities
        return {"language": language, "language_confidence": confidence}


def extract_ngram_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a unit vector per text: square roots of hashed n-gram frequencies, ignoring case, digits and punctuation."""
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, text in zip(counts, texts):
        words = (
            text.decode(errors="ignore")
            .lower()
            .encode()
            .translate(_LETTERS_ONLY)
            .split()
        )
        padded_text = b" ".join([b"", *words, b"\0\0\0"])
        ngrams = np.ndarray(len(padded_text) - 3, "<u4", padded_text, strides=(1,))
        for start in range(0, len(ngrams), _BLOCK_BYTES):
            buckets = (
                ngrams[start : start + _BLOCK_BYTES].copy() & _NGRAM_MASKS
            ) * _NGRAM_HASH_MULTIPLIERS >> (32 - _FEATURE_BITS)
            row += np.bincount(buckets.ravel(), minlength=_N_FEATURES)
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def fit_language_id(
    docs: DataFrame, training: LanguageIdTrainingConfig = LanguageIdTrainingConfig()
) -> LanguageIdentifier:
    """Train a language identifier on `text` and `lang`. Rows with a null `lang` or no letters are ignored, and texts
    are deduplicated per language. Each binary classifier is fitted in its own task."""
    sample = materialize(_sample_per_language(docs, training), "language-sample")
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(
        row["lang"] for row in sample.select("lang").distinct().collect()
    ):
        languages_by_family.setdefault(training.family_of(language), []).append(
            language
        )

    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    svms = iter(_fit_binary_classifiers(sample, class_pairs, training))
    classifiers = [
        OneVersusOne(
            list(classes), np.array([next(svms) for _ in combinations(classes, 2)])
        )
        for classes in class_maps
    ]
    return LanguageIdentifier(classifiers[0], classifiers[1:])


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted `language` of each text and a `language_confidence` from 0 to 1.

    Texts that are null or have no letters get `UNDETERMINED` and 0, as do all texts if there was no training data.
    """
    schema = "language string, language_confidence double"
    return with_arrow_columns(
        repartition_if_small(docs), identifier.predict, schema, utf8(), _has_letter()
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}").eqNullSafe(True)


def _sample_per_language(
    docs: DataFrame, training: LanguageIdTrainingConfig
) -> DataFrame:
    """Return `lang`, `draw` and `features` for a stratified sample of up to about 2 * `sample_rows` rows per language."""
    valid_docs = docs.filter(F.col("lang").isNotNull() & _has_letter())
    fractions = valid_docs.groupBy("lang").agg(
        (2 * training.sample_rows / F.count("*")).alias("chance")
    )
    valid_docs = repartition_if_small(
        valid_docs.select(
            "lang",
            "text",
            deterministic_uniform(["doc_id", "text"], training.seed).alias("draw"),
        )
    )
    sampled_docs = valid_docs.join(
        broadcast_if_small(materialize(fractions, "languages")), "lang"
    ).filter("draw < chance")

    def encode_features(texts: pa.Array) -> dict:
        return {
            "features": [
                extract_ngram_features([text]).astype(np.float16).tobytes()
                for text in texts.to_pylist()
            ]
        }

    features_df = with_arrow_columns(
        sampled_docs, encode_features, "features binary", utf8(), slice_bytes=1 << 20
    )
    return features_df.groupBy("lang", "features").agg(F.min("draw").alias("draw"))


def _fit_binary_classifiers(
    sample: DataFrame,
    class_pairs: list[tuple[list, list]],
    training: LanguageIdTrainingConfig,
) -> list[np.ndarray]:
    """Fit one SVM per pair of language lists. Each class's row quota is split evenly among its languages."""
    assignments = [
        (
            language,
            pair_id,
            languages is pair[0],
            max(1, training.sample_rows // len(languages)),
        )
        for pair_id, pair in enumerate(class_pairs)
        for languages in pair
        for language in languages
    ]
    assignments = create_local_dataframe(
        sample.sparkSession,
        assignments,
        "lang string, contest int, is_positive boolean, quota int",
    )
    ranked = top_rows_per_group(sample, ["lang"], [F.col("draw")], training.sample_rows)
    examples = ranked.join(broadcast_if_small(assignments), "lang").filter(
        "place <= quota"
    )
    schema = "contest int, machine array<float>"
    classifiers = examples.groupBy("contest").applyInArrow(
        lambda group: _fit_classifier(group, training.cost), schema
    )
    return list(classifiers.toArrow().sort_by("contest")["machine"].to_numpy())


def _fit_classifier(examples: pa.Table, cost: float) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float16
    ).reshape(len(examples), -1)
    features = features.astype(np.float32)
    is_positive = examples["is_positive"].to_numpy()
    weights = apply_platt_scaling(
        fit_svm(features, is_positive, cost), features, is_positive
    )
    return pa.table({"contest": examples["contest"][:1], "machine": [weights]})
