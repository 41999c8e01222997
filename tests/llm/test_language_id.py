import numpy as np
import pytest

from tablework.llm.language_id import (
    UNDETERMINED,
    LanguageIdTrainingConfig,
    fit_language_id,
    with_language,
)
from tablework.llm.queries import language_predictions
from tablework.llm.svm import fit_svm
from tests.llm.corpora import (
    SYLLABLES,
    edge_case_documents,
    generate_text,
    read_stored_rows,
)

# Synthetic languages. Languages in the same family differ in only two syllables.
NORTH, SOUTH = SYLLABLES[:14], SYLLABLES[10:]
SYLLABLES_BY_LANGUAGE = {
    "da": [*NORTH, "øj", "æg"],
    "nb": [*NORTH, "øy", "kj"],
    "sv": [*NORTH, "ök", "äg"],
    "es": [*SOUTH, "ño", "ll"],
    "pt-BR": [*SOUTH, "ão", "lh"],
    "zz": ["語", "本", "の", "日"],
}


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = np.where(features[:, 0] + rng.normal(size=200) > 0.5, 1, -1)
    weights = fit_svm(features, labels > 0, cost=0.05)
    design_matrix = np.column_stack([features, np.ones(200)])
    gradient = weights - 2 * 0.05 * design_matrix.T @ (
        labels * np.maximum(0, 1 - labels * (design_matrix @ weights))
    )
    assert np.abs(gradient).max() < 0.05


def test_distinguishes_similar_languages_within_a_family(frame):
    def make_docs(seeds):
        rows = [
            (seed, generate_text(seed, 80, syllables), lang)
            for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
            for seed in seeds
        ]
        return frame("doc_id long, text string, lang string", rows)

    model = fit_language_id(
        make_docs(range(100)), LanguageIdTrainingConfig(sample_rows=40)
    )
    assert dict(
        zip(
            model.families.classes,
            (classifier.classes for classifier in model.languages),
        )
    ) == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt-BR"],
        "other": ["zz"],
    }
    rows = with_language(make_docs(range(200, 230)), model).collect()
    assert all(
        row.language == row.lang and 0.5 < row.language_confidence <= 1 for row in rows
    )

    mostly_spanish_df = frame(
        "text string",
        [
            [
                generate_text(1, 2000, SYLLABLES_BY_LANGUAGE["sv"])
                + " "
                + generate_text(2, 40_000, SYLLABLES_BY_LANGUAGE["es"])
            ]
        ],
    )
    assert with_language(mostly_spanish_df, model).first().language == "es"


def test_handles_edge_case_rows(odd_docs):
    rows = with_language(odd_docs, fit_language_id(odd_docs)).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        allowed = (
            ("en", "de", "fr")
            if any(map(str.isalpha, row.text or ""))
            else (UNDETERMINED,)
        )
        assert row.language in allowed and 0 <= row.language_confidence <= 1


def test_handles_single_language_and_empty_training_sets(odd_docs, no_docs, documents):
    assert with_language(
        documents(["word"]), fit_language_id(odd_docs.filter("lang = 'de'"))
    ).first()[2:] == ("de", 1)
    untrained_model = fit_language_id(no_docs)
    assert with_language(documents(["word"]), untrained_model).first()[2:] == (
        UNDETERMINED,
        0,
    )
    assert with_language(no_docs, untrained_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    langs = {row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir)}
    rows = language_predictions(spark, data_dir).collect()
    assert len(rows) == len(langs)
    assert np.mean(
        [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    ) == pytest.approx(1, abs=0.02)
