import math
import random
from collections import Counter

import pytest

from tablework.llm.bpe import read_ranks
from tablework.llm.language_model import TrainingConfig, fit_language_model, score_texts
from tablework.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import edge_case_documents

# Synthetic subject-verb-object grammar.
PHRASES = [
    ["the cat", "a dog", "my friend"],
    ["sat on", "ran past", "looked at"],
    ["every red door", "some old mat"],
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(options) for _ in range(count) for options in PHRASES)


def expected_unigram_rows(
    training_texts: list[str | None], docs: list[tuple]
) -> list[tuple]:
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)])
        for doc_id, text, *_ in docs
    ]
    return [
        (
            i,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.5) / total) for n in freqs),
        )
        for i, freqs in freqs_by_doc
    ]


def test_score_depends_on_word_order_and_covers_full_text(documents, ranks):
    model = fit_language_model(
        documents([generate_sentences(seed, 40) for seed in range(300)]), ranks
    )
    unseen = generate_sentences(1000, 30)
    long_prefix = generate_sentences(1001, 3000)
    shuffled = " ".join(random.Random(0).sample(unseen.split(), len(unseen.split())))
    texts = [unseen, shuffled, f"{long_prefix} {unseen}", f"{long_prefix} {shuffled}"]
    ordered_row, shuffled_row, long_ordered_row, long_shuffled_row = (
        score_texts(documents(texts), model).orderBy("doc_id").collect()
    )
    assert ordered_row.unigram_score == pytest.approx(shuffled_row.unigram_score)
    assert (
        ordered_row.score > ordered_row.unigram_score / 3
        and shuffled_row.score < shuffled_row.unigram_score
    )
    assert long_ordered_row.score - long_shuffled_row.score == pytest.approx(
        ordered_row.score - shuffled_row.score, rel=0.05
    )


def test_rare_subwords_have_distinct_symbols_and_are_predicted_from_context(
    documents, ranks
):
    tokens = [
        token
        for token in ranks
        if token[:1] == b" " and token[1:].isalpha() and token.islower()
    ][:1600]
    pairs = [
        (first + second).decode() for first, second in zip(tokens[::2], tokens[1::2])
    ]
    texts = [
        "".join(random.Random(seed).sample(pairs, len(pairs))) for seed in range(300)
    ]
    model = fit_language_model(documents(texts).coalesce(1), ranks)
    assert len(
        {model.reader.alphabet.symbols[ranks[token]] for token in tokens}
    ) == len(tokens)

    # Equally frequent subwords 128 positions apart are leaves of the same group.
    swapped = [(tokens[n] + tokens[n + 1 - 128]).decode() for n in range(1400, 1600, 2)]
    original_row, swapped_row = (
        score_texts(documents(["".join(pairs[700:]), "".join(swapped)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.unigram_score == pytest.approx(
        swapped_row.unigram_score
    ) and original_row.score > swapped_row.score + len(swapped)


@pytest.mark.parametrize("common_words", [0, 50])
def test_handles_edge_case_rows_with_most_words_looked_up_by_join(
    odd_docs, ranks, cluster_like, common_words
):
    model = fit_language_model(
        odd_docs.filter("doc_id < 7"),
        ranks,
        TrainingConfig(common_words=common_words, most_passes=1),
    )
    scores_df = score_texts(odd_docs, model)
    training_texts = [
        text
        for doc_id, text, *_ in edge_case_documents()
        if doc_id is not None and doc_id < 7
    ]
    expected = expected_unigram_rows(training_texts, edge_case_documents())
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "unigram_score"), expected
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens
        for row in scores_df.collect()
    )


def test_handles_empty_input(no_docs, documents, ranks):
    untrained_model = fit_language_model(no_docs, ranks)
    assert score_texts(no_docs, untrained_model).collect() == []
    row = score_texts(documents(["two words"]), untrained_model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < -9


def test_query_matches_reference_sql_and_generalises(spark, data_dir):
    scores_df = language_model_scores(spark, data_dir)
    assert_matches_sql(
        scores_df.drop("score", "n_subwords"), UNIGRAM_SCORES_SQL, data_dir
    )
    totals = scores_df.groupBy("held_out").sum("score", "n_subwords").collect()
    perplexity = {
        held_out: 10 ** (-score / n_subwords) for held_out, score, n_subwords in totals
    }
    assert perplexity[True] < min(150, 1.2 * perplexity[False])
