import re

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, repeat

from fillgauge.llm.mixing import MixTarget, SourceSizeHistogram, mix_sources
from tests.support import assert_same_rows, get_final_plan

DOC_COUNTS_BY_SOURCE = {"large": 3000, "middle": 600, "twin": 600, None: 150}
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def corpus(spark):
    sources = lit(
        [
            source
            for source, count in DOC_COUNTS_BY_SOURCE.items()
            for _ in range(count // 150)
        ]
    )
    return spark.range(sum(DOC_COUNTS_BY_SOURCE.values())).select(
        col("id").alias("doc_id"),
        sources[expr("id div 150")].alias("source"),
        repeat(lit("word "), (col("id") % MAX_DOC_LENGTH + 1).cast("int")).alias(
            "text"
        ),
    )


def brute_force_weights(token_counts, target):
    """Decrease the exponent from 1 until the weights reach the target entropy or a source would exceed ``max_epochs``."""
    weights = token_counts / token_counts.sum()
    for exponent in np.linspace(1, 0, 20_001):
        if -(weights * np.log(weights)).sum() >= target.entropy * np.log(
            len(token_counts)
        ):
            break
        candidate_weights = token_counts**exponent / (token_counts**exponent).sum()
        if (
            candidate_weights * (target.tokens or token_counts.sum()) / token_counts
        ).max() > target.max_epochs + 1e-9:
            break
        weights = candidate_weights
    return weights


@pytest.mark.parametrize(
    "target",
    [MixTarget(), MixTarget(1, 9), MixTarget(1, 2), MixTarget(0.9, 4, 20_000)],
    ids=str,
)
def test_sources_reach_target_weights_with_only_last_epoch_partial(corpus, target):
    mixture = mix_sources(corpus, target).toPandas().fillna({"source": "none"})
    token_counts = (
        np.array(list(DOC_COUNTS_BY_SOURCE.values())) * (MAX_DOC_LENGTH + 1) / 2
    )
    for (source, doc_count), weight in zip(
        DOC_COUNTS_BY_SOURCE.items(), brute_force_weights(token_counts, target)
    ):
        source_rows = mixture[mixture["source"] == (source or "none")]
        token_budget = round(
            source_rows["source_weight"].iloc[0] * (target.tokens or token_counts.sum())
        )
        assert source_rows["source_weight"].unique() == pytest.approx(
            [weight], abs=1e-4
        )
        assert (
            token_budget
            <= source_rows["n_tokens"].sum()
            < token_budget + MAX_DOC_LENGTH
        )
        epoch_stats = source_rows.groupby("epoch")["doc_id"].agg(["size", "nunique"])
        assert (epoch_stats["size"] == epoch_stats["nunique"]).all() and (
            epoch_stats["size"].iloc[:-1] == doc_count
        ).all()
        assert len(epoch_stats) <= target.max_epochs


def test_sources_are_evenly_interleaved_and_reshuffled_each_epoch(corpus):
    mixture = (
        mix_sources(corpus, MixTarget(1, 9))
        .toPandas()
        .fillna({"source": "none"})
        .sort_values("position")
    )
    token_counts = mixture.groupby([mixture["position"] // 0.25, "source"])[
        "n_tokens"
    ].sum()
    assert (
        len(token_counts) == 16
        and token_counts.max() - token_counts.min() < 2 * MAX_DOC_LENGTH
    )
    first_epoch, second_epoch = (
        list(mixture.query(f"source == 'none' and epoch == {epoch}")["doc_id"])
        for epoch in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch not in (
        second_epoch,
        sorted(first_epoch),
    )


def test_mixture_depends_on_seed_but_not_partitioning(corpus):
    mixture = mix_sources(corpus).toArrow()
    assert_same_rows(mix_sources(corpus.repartition(5)), mixture)
    assert set(mix_sources(corpus, seed=1).toArrow()["doc_id"].to_pylist()) != set(
        mixture["doc_id"].to_pylist()
    )


def test_explicit_token_counts_override_word_counts(corpus):
    assert (
        mix_sources(corpus, MixTarget(1, 9, tokens=400), tokens=lit(1)).count() == 400
    )


def test_plan_has_no_python_udfs_and_prunes_unused_text_column(corpus):
    mixture, text_alias = mix_sources(corpus), f" AS {corpus.columns.index('text')}#"
    full_plan = get_final_plan(mixture)
    pruned_plan = get_final_plan(mixture.select("doc_id", "position"))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", full_plan)
    assert text_alias in full_plan and text_alias not in pruned_plan


def test_rejects_token_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        SourceSizeHistogram({100: 2}).exponent(MixTarget(max_epochs=2, tokens=401))
