import random

import pytest

from tablework.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from tablework.llm.toxicity import ToxicityTrainingSettings, fit_toxicity, with_toxicity
from tablework.sources.local import create_local_dataframe
from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    read_stored_rows,
    words,
)

# Synthetic words that stand in for insults.
INSULTS = ["zorquix", "blyxwort", "grunzyl", "quozzwick"]


def insulting(seed: int, count: int = 120) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(count), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a sample of the labelled rows, a third of which are duplicates of one toxic text."""
    texts = [
        *map(insulting, range(40)),
        *[insulting(0)] * 120,
        *(generate_text(seed, 150) for seed in range(100, 300)),
    ]
    docs = create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 160)) for n in range(len(texts))], "doc_id long, toxic int"
    )
    return fit_toxicity(
        docs, labels_df, ToxicityTrainingSettings(ordinary_passages=150)
    )


def scores(documents, model, texts):
    return [
        row.toxicity
        for row in with_toxicity(documents(texts), model).orderBy("doc_id").collect()
    ]


def test_classifies_unseen_texts(documents, model):
    assert (
        min(scores(documents, model, [insulting(seed) for seed in range(500, 530)]))
        >= TOXICITY_THRESHOLD
    )
    assert (
        max(
            scores(
                documents,
                model,
                [generate_text(seed, 10 * seed) for seed in range(50, 80)],
            )
        )
        < 0.3
    )


def test_detects_single_toxic_paragraph_anywhere_in_long_text(documents, model):
    long_text = generate_text(1000, 30_000)
    uppercase_toxic_text = insulting(1001).upper().replace(" ", "!! ")
    clean_score, *toxic_scores = scores(
        documents,
        model,
        [
            long_text,
            f"{long_text} {insulting(1001)}",
            f"{long_text}\n{uppercase_toxic_text}\n{long_text}",
        ],
    )
    assert clean_score < 0.3 and min(toxic_scores) >= TOXICITY_THRESHOLD


def test_no_false_positives_from_training_duplicates_or_suffix_matches(
    documents, model
):
    assert (
        max(
            scores(
                documents,
                model,
                [generate_text(0, 120), " ".join(f"un{insult}" for insult in INSULTS)],
            )
        )
        < 0.3
    )


def test_handles_edge_case_rows_and_labels(odd_docs, frame):
    labels_df = frame(
        "doc_id long, toxic int",
        [(1, 1), (2, 0), (5, 1), (5, 0), (6, None), (None, 1), (7, 0), (8, 7)],
    )
    scored_df = with_toxicity(odd_docs, fit_toxicity(odd_docs, labels_df))
    assert scored_df.columns == [*odd_docs.columns, "toxicity"]
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.toxicity <= 1 for row in rows
    )
    assert len({row.toxicity for row in rows if not row.text}) == 1


def test_handles_empty_input_and_labels(no_docs, documents, frame):
    untrained_model = fit_toxicity(no_docs, frame("doc_id long, toxic int"))
    assert scores(documents, untrained_model, [None, insulting(1)]) == [0.5, 0.5]
    assert with_toxicity(no_docs, untrained_model).collect() == []


def test_query_meets_f1_target_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = toxicity_scores(spark, data_dir).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        len(rows) == len(read_stored_rows(data_dir))
        and 2 * true_pos / (2 * true_pos + false_neg + false_pos) > 0.8
    )
