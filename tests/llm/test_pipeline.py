from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablework.llm.bpe import Vocabulary, read_ranks, with_decoded
from tablework.llm.queries import read_documents
from tablework.plans.explain import summarize_plan
from tablework.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, read_stored_rows
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_repeats import brute_force_remove_repeats


def stage_results(spark, docs, data_dir) -> list:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, results[-1], data_dir)
        assert list(summarize_plan(result_df).operators).count("ArrowEvalPython") <= 1
        results.append(materialize(result_df, name))
    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    *stage_dfs, tokens_df = stage_results(
        spark, read_documents(spark, data_dir), data_dir
    )
    raw, clean, deduplicated, trimmed, mixture = (
        {row.doc_id: row for row in docs.collect()} for docs in stage_dfs
    )

    outcomes = Counter(
        (row["toxic"], row["doc_id"] in clean)
        for row in read_stored_rows(data_dir, "labels")
    )
    assert (
        outcomes[1, False] > 3 * outcomes[1, True]
        and outcomes[0, False] < 0.01 * outcomes[0, True]
    )
    assert (
        clean.items() <= raw.items()
        and deduplicated.items() <= clean.items()
        and mixture.items() <= trimmed.items()
    )
    assert set(deduplicated) == {
        row[0]
        for row in brute_force_near_duplicates([row[:2] for row in clean.values()], 80)
        if row[3]
    }
    removal_results = zip(
        deduplicated,
        brute_force_remove_repeats([row.text for row in deduplicated.values()]),
    )
    expected = {
        doc_id: text
        for doc_id, (_, kept_bytes) in removal_results
        if (text := kept_bytes.decode(errors="ignore"))
    }
    assert {
        doc_id: row.text
        for doc_id, row in trimmed.items()
        if row.n_chars == len(row.text)
    } == expected
    assert 0.8 * len(trimmed) < len(mixture) < len(trimmed)

    ordered_rows = corpus_pipeline.mix_sources(spark, stage_dfs[3], data_dir).collect()
    decoded_df = with_decoded(tokens_df, Vocabulary.of(read_ranks())).filter(
        "decodes_to_text"
    )
    expected = [
        (position, row.doc_id, row.text.encode())
        for position, row in enumerate(ordered_rows, start=1)
    ]
    assert_same_rows(decoded_df.select("position", "doc_id", "decoded"), expected)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), tokens_df)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, data_dir):
    docs = odd_docs.withColumns(
        dict.fromkeys(
            ["toxicity", "kept", "removed", "slot", "position"], F.lit("extra")
        )
    )
    _, clean_df, _, trimmed_df, mixture_df, tokens_df = stage_results(
        spark, docs, data_dir
    )
    assert clean_df.count() == len(edge_case_documents())
    assert_same_rows(
        trimmed_df.filter("doc_id IN (1, 2, 8)").select("text", "kept"),
        [(None, "extra"), ("", "extra")],
    )
    assert tokens_df.filter("decodes_to_text").count() == mixture_df.count() > 0
    assert corpus_pipeline.tokenize(spark, docs, data_dir).filter(
        "position IS NULL"
    ).count() == len(edge_case_documents())


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_handles_empty_input(spark, no_docs, data_dir, stage):
    assert stage(spark, materialize(no_docs, "empty"), data_dir).collect() == []
