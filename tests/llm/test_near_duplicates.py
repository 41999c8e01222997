import random
from itertools import combinations

from tablework.llm.linking import BlockLimits
from tablework.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tablework.llm.queries import near_duplicate_components
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    read_stored_rows,
    words,
)
from tests.llm.test_components import flood_fill_components


def brute_force_near_duplicates(
    docs: list[tuple], threshold_percent: int
) -> list[tuple]:
    """Return the expected near-duplicate group rows for (id, text) tuples, using all-pairs Jaccard similarity."""
    token_lists = [(text or "").encode().lower().split() for _, text in docs]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = flood_fill_components(edges + [(i, i) for i in range(len(docs))])
    ids_by_root = {
        root: [docs[i][0] for i in roots if roots[i] == root and docs[i][0] is not None]
        for root in roots.values()
    }
    group_ids = [min(ids_by_root[roots[i]], default=None) for i in range(len(docs))]
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(docs, shingle_sets, group_ids)
    ]


def replace_random_words(original: list[str], n_edits: int, seed: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(original)), n_edits)
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(original)
    )


def test_grouping_handles_threshold_transitivity_case_and_short_texts(documents):
    tokens = [f"w{n}" for n in range(400)]
    spans = [(0, 104), (0, 89), (200, 304), (200, 288), (8, 112), (16, 120), (24, 128)]
    texts = [" ".join(tokens[start:stop]) for start, stop in spans]
    texts += [
        "A b\tC",
        "a  B\nc ",
        "a b c d",
        "a b c d e",
        "ab c",
        "É x",
        "é x",
        "a\xa0b c",
        "",
        " ",
        None,
    ]
    groups_df = find_near_duplicate_groups(
        documents(texts), SimilaritySettings(threshold=0.85)
    )
    expected = brute_force_near_duplicates(list(enumerate(texts)), 85)
    assert [row[2] for row in expected[:9]] == [0, 0, 2, 3, 0, 0, 0, 7, 7]
    assert_same_rows(groups_df, expected)


def test_large_groups_of_varying_similarity_are_split_across_blocks(
    documents, cluster_like
):
    texts = [replace_random_words(words(1, 200), 1, seed) for seed in range(90)]
    texts += [
        replace_random_words(words(2, 120), 1 + seed % 4, seed) for seed in range(90)
    ]
    texts += [generate_text(3, 50)] * 30 + [
        generate_text(seed, 50) for seed in range(10, 40)
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(texts), SimilaritySettings(blocks=BlockLimits(n_rows=24))
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(list(enumerate(texts)), 80))


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs),
        brute_force_near_duplicates([row[:2] for row in edge_case_documents()], 80),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row[:2] for row in edge_case_documents() if row[0] not in (11, 2**63 - 1)
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in read_stored_rows(data_dir)], 85
    )
    assert_same_rows(near_duplicate_components(spark, data_dir), expected)
