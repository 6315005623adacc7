"""Temperature-based source mixing using only built-in SQL functions.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution, and 0
weights all sources equally. Weights are converted to token budgets. Each budget is filled with as many
full epochs as fit, followed by a partial epoch. Each epoch reads the source's document blocks in its
own permutation, so an entire source is never sorted in a single task.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from fillgauge.llm.texts import WORD_PATTERN
from fillgauge.operators.columns import column_named
from fillgauge.operators.joins import broadcast_if_small, lookup_join
from fillgauge.scratch import materialize

_ADDED_COLUMNS = ("n_tokens", "source_weight", "epoch", "position")


@dataclass(frozen=True)
class MixTarget:
    """Target size and constraints for a mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps the number of passes over a source and takes precedence if the two conflict.
    ``tokens`` is the size of the mixture and defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    tokens: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.tokens or 0) < 0:
            raise ValueError(f"Impossible target: {self}")


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the point closest to ``target`` that satisfies a monotone ``predicate``, which must hold at ``feasible``."""
    if predicate(target):
        return target
    while abs(target - feasible) > 1e-12:
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


@dataclass(frozen=True)
class SourceSizeHistogram:
    """Number of sources by token count. A corpus of T tokens has fewer than sqrt(2 T) distinct source sizes."""

    sources: Mapping[int, int]

    def total(self, exponent: float = 1) -> float:
        """Return the sum of the sources' token counts, each raised to ``exponent``."""
        return sum(count * size**exponent for size, count in self.sources.items())

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the source weights, in nats."""
        total = self.total(exponent)
        weights = (
            (size**exponent / total, count) for size, count in self.sources.items()
        )
        return -sum(count * weight * math.log(weight) for weight, count in weights)

    def budget(self, target: MixTarget) -> float:
        """Return the mixture's total token budget."""
        return self.total() if target.tokens is None else target.tokens

    def exponent(self, target: MixTarget) -> float:
        """Find the largest exponent that meets the entropy target.

        The exponent is increased if the smallest source would otherwise exceed ``max_epochs``.
        """
        if not self.sources:
            return 1.0
        budget = self.budget(target)
        min_size = min(self.sources)
        if budget > target.max_epochs * self.total():
            raise ValueError(
                f"{budget} tokens take more than {target.max_epochs} epochs of {self.total()} tokens"
            )
        min_entropy = target.entropy * self.entropy(0)
        entropy_exponent = _bisect(
            lambda power: self.entropy(power) >= min_entropy, 0.0, 1.0
        )
        return _bisect(
            lambda power: budget * min_size ** (power - 1)
            <= target.max_epochs * self.total(power),
            1.0,
            entropy_exponent,
        )


def compute_source_budgets(
    source_sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``source_weight`` and ``budget``, given one row per source with positive ``source_tokens``."""
    histogram = SourceSizeHistogram(
        dict(sorted(source_sizes.groupBy("source_tokens").count().collect()))
    )
    exponent = histogram.exponent(target)
    weight = F.pow("source_tokens", exponent) / (histogram.total(exponent) or 1)
    budget = F.round(weight * histogram.budget(target)).cast("long")
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "source_weight": weight, "budget": budget}
    )


def _preceding_token_count(
    count_column: str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(count_column).over(window) - col(count_column)


def _expand_block_epochs(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """List the epochs that include each block, with the block's token offset into the source's budget in each."""
    source_sizes = blocks.groupBy("source").agg(
        F.sum("block_tokens").alias("source_tokens")
    )
    budgets = materialize(
        compute_source_budgets(source_sizes, target).filter("budget > 0"), "mixing"
    )
    epochs = explode(
        sequence(lit(0), expr("(budget - 1) div source_tokens").cast("int"))
    )
    permutation = [xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    block_offset = col("epoch") * col("source_tokens") + _preceding_token_count(
        "block_tokens", ["source", "epoch"], permutation
    )
    return (
        lookup_join(blocks, broadcast_if_small(budgets), ["source"], "inner")
        .withColumn("epoch", epochs)
        .withColumn("spent", block_offset)
        .filter("spent < budget")
        .groupBy("source", "block", "source_weight", "budget")
        .agg(collect_list(struct("epoch", "spent")).alias("visits"))
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a training mixture from ``doc_id``, ``source`` and ``text``, with one row per document occurrence.

    Adds ``n_tokens``, ``source_weight``, ``epoch`` (zero-based) and ``position`` (0 to 1), overwriting any
    columns with those names. When sorted by ``position``, every contiguous range follows the target weights.
    Texts are never truncated, so a source can exceed its budget by less than one document.

    ``tokens`` is an expression for a row's token count and defaults to the whitespace-delimited word count.
    Rows with no tokens, such as null and empty texts, are dropped. A null source is treated as a regular
    source, equal-sized sources get equal weights, and rows with duplicate or null IDs are separate documents.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    # For N documents, this bounds both documents per block and blocks per source at about sqrt(N).
    block_count = math.isqrt(documents.count()) + 1
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    # Alias input columns by index to avoid name collisions while still allowing column pruning.
    input_columns = [
        name for name in documents.columns if name.lower() not in _ADDED_COLUMNS
    ]
    aliased_columns = [
        column_named(name).alias(str(index)) for index, name in enumerate(input_columns)
    ]
    rows = documents.select(
        *aliased_columns,
        "source",
        doc_hash.alias("draw"),
        token_count.cast("long").alias("n_tokens"),
    )
    rows = rows.withColumn("block", pmod("draw", block_count))

    blocks = (
        rows.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .filter("block_tokens > 0")
    )
    block_epochs = materialize(
        _expand_block_epochs(materialize(blocks, "mixing"), target, seed), "mixing"
    )
    with_offsets = rows.withColumn(
        "offset",
        _preceding_token_count("n_tokens", ["source", "block"], ["draw", "n_tokens"]),
    )
    occurrences = lookup_join(
        with_offsets, broadcast_if_small(block_epochs), ["source", "block"], "inner"
    ).select("*", inline("visits"))
    start = when(col("n_tokens") > 0, col("spent") + col("offset"))
    in_budget = occurrences.filter(start < col("budget")).withColumn(
        "position", start / col("budget")
    )
    return in_budget.select(*map(str, range(len(input_columns))), *_ADDED_COLUMNS).toDF(
        *input_columns, *_ADDED_COLUMNS
    )
