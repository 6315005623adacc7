"""Trade audit trail: every version of each trade with its validity interval (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when

from fillgauge.loads.corrections import (
    CANCEL,
    CORRECTION_ORDER,
    AMENDMENT_COLUMN_MAP,
    get_valid_corrections,
)
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.operators.nearby import apply_sliced_window
from fillgauge.operators.running import number_and_forward_fill, with_range_slice
from fillgauge.scratch import materialize
from fillgauge.sources.published import write_parquet

_TRADE_KEY = ["trade_id"]


def _until_first_cancellation(corrections: DataFrame) -> DataFrame:
    sort_key = struct(*CORRECTION_ORDER)
    cancellations = (
        corrections.filter(col("correction_type") == CANCEL)
        .groupBy(*_TRADE_KEY)
        .agg(F.min(sort_key).alias("end"))
    )
    is_effective = col("end").isNull() | (sort_key <= col("end"))
    return (
        lookup_join(corrections, cancellations, _TRADE_KEY)
        .filter(is_effective)
        .drop("end")
    )


def build_version_history(executions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each booked execution as version 0, plus one version per correction through its first cancellation.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the latest version. Null
    values in a correction, and all values in a cancellation, are forward-filled.
    """
    is_cancelled = col("correction_type") == CANCEL
    effective_corrections = _until_first_cancellation(
        get_valid_corrections(corrections)
    ).withColumns(
        {
            "cancelled": is_cancelled,
            **{
                name: when(~is_cancelled, col(name))
                for name in AMENDMENT_COLUMN_MAP.values()
            },
        }
    )
    sliced = with_range_slice(effective_corrections, _TRADE_KEY, CORRECTION_ORDER)
    versions = apply_sliced_window(
        number_and_forward_fill(
            sliced, _TRADE_KEY, CORRECTION_ORDER, list(AMENDMENT_COLUMN_MAP.values())
        ),
        _TRADE_KEY,
        CORRECTION_ORDER,
        lambda window: {"valid_to": lead("corrected_at").over(window)},
        after=1,
    )
    # One trade may have most of the corrections, and only an inner join can split skewed right-side partitions.
    corrected = lookup_join(
        executions, materialize(versions, "versions"), _TRADE_KEY, "inner"
    ).select(
        "trade_id",
        col("position").cast("int").alias("version"),
        "correction_id",
        *[
            coalesce(new_name, name).alias(name)
            for name, new_name in AMENDMENT_COLUMN_MAP.items()
        ],
        "cancelled",
        col("corrected_at").alias("valid_from"),
        "valid_to",
    )
    first_corrections = sliced.groupBy(*_TRADE_KEY).agg(
        F.min("corrected_at").alias("valid_to")
    )
    booked = executions.select(
        "trade_id", *AMENDMENT_COLUMN_MAP, col("tradetime").alias("valid_from")
    )
    initial_versions = booked.withColumns({"version": lit(0), "cancelled": lit(False)})
    return union_by_name(
        corrected, lookup_join(initial_versions, first_corrections, _TRADE_KEY)
    )


def store_version_history(
    executions: DataFrame, corrections: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``trade_history`` table in ``output_dir`` and return its rows."""
    return write_parquet(
        build_version_history(executions, corrections), f"{output_dir}/trade_history"
    )
