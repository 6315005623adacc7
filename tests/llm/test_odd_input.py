"""Test every operator and pipeline stage on nulls, extreme texts, duplicate rows, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fillgauge.llm.decontamination import find_contamination
from fillgauge.llm.language_id import identify_language, train_language_model
from fillgauge.llm.lm_scoring import score_texts, train_ngram_model
from fillgauge.llm.mixing import MixTarget, mix_sources
from fillgauge.llm.near_duplicates import near_duplicate_groups
from fillgauge.llm.repeated_spans import remove_repeated_spans
from fillgauge.llm.secret_scan import (
    generate_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from fillgauge.llm.toxicity import score_toxicity, train_toxicity_model
from fillgauge.llm.unigrams import compute_unigram_scores
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df

ROWS = make_edge_case_rows()
ALL_IDS = Counter(row[0] for row in ROWS)
EMPTY_TEXT_IDS = [100, None, 103, 104]


def make_benchmark_items(docs):
    return docs.filter("doc_id < 2 or doc_id is null").selectExpr(
        "doc_id as item_id", "text"
    )


def make_toxicity_labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 as toxic")


# Operators that add columns to their input, each paired with the names of the added columns.
ANNOTATORS = {
    "contamination": (
        lambda docs: find_contamination(docs, make_benchmark_items(docs)),
        ["matches"],
    ),
    "language": (
        lambda docs: identify_language(docs, train_language_model(docs, steps=20)),
        ["lang_pred", "score"],
    ),
    "ngrams": (lambda docs: score_texts(docs, train_ngram_model(docs)), ["score"]),
    "routed_ngrams": (
        lambda docs: score_texts(docs, train_ngram_model(docs), max_broadcast_bytes=-1),
        ["score"],
    ),
    "secrets": (
        lambda docs: scan_secrets(
            docs, train_randomness_model(generate_labelled_samples(docs, 5))
        ),
        ["secrets"],
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, make_toxicity_labels(docs))
        ),
        ["score"],
    ),
}
SUMMARISERS = {
    "near_duplicates": near_duplicate_groups,
    "repeated_spans": remove_repeated_spans,
    "unigrams": lambda docs: compute_unigram_scores(docs, docs),
}
# The ids that each filtering stage drops.
EXPECTED_DROPPED_IDS = {
    "language_id": [*EMPTY_TEXT_IDS, 107],
    "simhash_near_dedup": [None, 103, 104, 106, 1],
    "decontamination": [],
    "secret_scan": [],
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, ROWS)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


def count_doc_ids(table):
    return Counter(table["doc_id"].to_pylist())


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotators_preserve_rows_and_overwrite_only_output_columns(odd, name):
    operator, output_columns = ANNOTATORS[name]
    result = operator(
        odd.withColumns(dict.fromkeys(output_columns, lit("stale")))
    ).toArrow()
    assert (
        sorted(result.column_names) == sorted([*odd.columns, *output_columns])
        and count_doc_ids(result) == ALL_IDS
    )
    assert all(
        set(result[column].to_pylist()) == {column}
        for column in CONFLICTING_COLUMN_NAMES
    )
    assert all(
        value not in (None, "stale")
        for column in output_columns
        for value in result[column].to_pylist()
    )
    null_text_output, empty_text_output = (
        [
            row[output_columns[-1]]
            for row in result.to_pylist()
            if row["doc_id"] == doc_id
        ]
        for doc_id in (100, 103)
    )
    assert null_text_output == empty_text_output


@pytest.mark.parametrize("name", SUMMARISERS)
def test_summarisers_return_one_complete_row_per_input_row(odd, name):
    result = SUMMARISERS[name](odd).toArrow()
    assert count_doc_ids(result) == ALL_IDS
    assert all(
        None not in row.values()
        for row in result.to_pylist()
        if row["doc_id"] is not None
    )
    original, duplicate = (row for row in result.to_pylist() if row["doc_id"] == 1)
    assert original == duplicate


def test_mixture_drops_only_rows_without_words(odd):
    result = mix_sources(
        odd.withColumn("epoch", lit("stale")), MixTarget(entropy=0)
    ).toArrow()
    assert count_doc_ids(result) == ALL_IDS - Counter(EMPTY_TEXT_IDS) and set(
        result["epoch"].to_pylist()
    ) == {0}
    assert all(
        set(result[column].to_pylist()) == {column}
        for column in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", [*ANNOTATORS, *SUMMARISERS])
def test_empty_input_returns_no_rows(odd, name):
    operator = ANNOTATORS[name][0] if name in ANNOTATORS else SUMMARISERS[name]
    assert operator(odd.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_input_columns_and_drop_expected_rows(
    spark, odd, sample_dir, name, stage
):
    result = stage(spark, odd, sample_dir)
    assert result.dtypes[: len(odd.columns)] == odd.dtypes
    if name in EXPECTED_DROPPED_IDS:
        assert result.columns == odd.columns and count_doc_ids(
            result.toArrow()
        ) == ALL_IDS - Counter(EXPECTED_DROPPED_IDS[name])
    else:
        assert set(count_doc_ids(result.toArrow())) <= set(ALL_IDS) - {100, 103, 104}
    assert stage(spark, odd.filter("doc_id < 0"), sample_dir).collect() == []


def test_language_stage_without_labels_drops_only_texts_without_letters(
    spark, odd, sample_dir
):
    filtered_df = corpus_pipeline.filter_by_language(
        spark, odd.withColumn("lang", lit(None).cast("string")), sample_dir
    )
    assert count_doc_ids(filtered_df.toArrow()) == ALL_IDS - Counter(
        EXPECTED_DROPPED_IDS["language_id"]
    )
