"""Align uploaded model signals and labels with the realized returns used to evaluate them.

A *run* is one registration of a model for a symbol. Its *timeline* is that symbol's series of realized returns.
Every input is deduplicated by key before it is joined, so repeated uploads never produce duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    last,
    lead,
    lit,
    struct,
    when,
)

from tickloom.functions.metrics import predicted_class
from tickloom.functions.missing import nan_to_null
from tickloom.functions.series import (
    BAR_SERIES,
    RUN_SERIES,
    TIMELINE_SERIES,
    SeriesSpec,
)
from tickloom.operators.deliveries import deduplicate_by_key
from tickloom.operators.joins import fan_out_join
from tickloom.validation import require_columns

SIGNAL_KEY = TIMELINE_SERIES.columns

_RUNS_BY_SYMBOL = SeriesSpec(("symbol",), ("model",))
_ROWS_PER_RUN = 250

# An uploaded row sorts immediately before the timeline row with the same timestamp.
_MERGED_TIMELINE_SERIES = SeriesSpec(TIMELINE_SERIES.keys, ("ts", "_on_timeline"))


def get_latest_runs(model_runs: DataFrame) -> DataFrame:
    """Return the latest run per model and symbol. Names must match exactly; `positive_label` defaults to 1."""
    runs = model_runs.select(
        *RUN_SERIES.keys,
        "run_id",
        coalesce("positive_label", lit(1)).alias("positive_label"),
    )
    return deduplicate_by_key(runs, RUN_SERIES.keys, "run_id")


def deduplicate_returns(realized_returns: DataFrame) -> DataFrame:
    """Return one `ret` per symbol and timestamp, null if missing. Duplicate rows are assumed to be identical."""
    return realized_returns.groupBy(*BAR_SERIES.columns).agg(
        F.max(nan_to_null("ret")).alias("ret")
    )


def get_latest_signals(model_signals: DataFrame) -> DataFrame:
    """Return the latest signal per run and timestamp. A later missing `exposure` overrides an earlier value."""
    return deduplicate_by_key(
        model_signals.withColumn("exposure", nan_to_null("exposure")),
        SIGNAL_KEY,
        "signal_seq",
    )


def build_timelines(
    runs: DataFrame,
    returns: DataFrame,
    signals: DataFrame | None = None,
    model_labels: DataFrame | None = None,
) -> DataFrame:
    """Join each run to its symbol's returns, partitioned so windows over `TIMELINE_SERIES` need no further shuffle.

    With `signals` from `get_latest_signals`, adds `exposure`, the `prediction` derived from it, and `was_filled`,
    which flags missing signals that defaulted to flat. Timestamps must match exactly: nothing is forward-filled, and
    signals with no matching timeline row are dropped.

    With `model_labels`, adds `true_label` and `label_source`. The `shared` label indicates whether the next return
    is positive. A run that supplied any labels is evaluated only against those (`own`): the source is chosen per run,
    and missing labels never fall back to the other source.
    """
    uploads = {} if signals is None else {"exposure": signals}
    if model_labels is not None:
        uploads["_own"] = model_labels.groupBy(*SIGNAL_KEY).agg(
            F.max("true_label").alias("_own")
        )
        runs_with_labels = (
            model_labels.select("run_id")
            .distinct()
            .withColumn("label_source", lit("own"))
        )
        runs = runs.join(runs_with_labels, "run_id", "left").fillna(
            {"label_source": "shared"}
        )
        returns = returns.withColumn(
            "_shared", (lead("ret").over(BAR_SERIES.ordered()) > 0).cast("int")
        )

    timeline_df = fan_out_join(runs, _RUNS_BY_SYMBOL, returns, _ROWS_PER_RUN)
    timeline_df = _merge_uploads(timeline_df, uploads, returns.select("ts").distinct())
    if model_labels is not None:
        label = when(col("label_source") == "own", col("_own")).otherwise(
            col("_shared")
        )
        timeline_df = timeline_df.withColumn("true_label", label).drop(
            "_own", "_shared"
        )
    return timeline_df if signals is None else _fill_exposure(timeline_df)


def _merge_uploads(
    timeline_df: DataFrame, uploads: Mapping[str, DataFrame], calendar_df: DataFrame
) -> DataFrame:
    """Add each upload's named column to the timeline, using a union and a per-run window ordered by timestamp.

    Uploaded rows at timestamps with no market return are dropped first, so the calendar bounds the size of every run.
    """
    events_df = timeline_df.withColumn("_on_timeline", lit(True))
    latest_values = {}
    for name, upload_df in uploads.items():
        timestamped_df = upload_df.join(calendar_df, "ts", "left_semi").withColumn(
            name, struct("ts", name)
        )
        events_df = events_df.unionByName(
            timestamped_df.select(*SIGNAL_KEY, name), allowMissingColumns=True
        )
        latest_values[name] = last(name, ignorenulls=True).over(
            _MERGED_TIMELINE_SERIES.so_far()
        )
    exact_matches = {
        name: when(col(name)["ts"] == col("ts"), col(name)[name]) for name in uploads
    }
    return (
        events_df.withColumns(latest_values)
        .filter("_on_timeline")
        .withColumns(exact_matches)
        .drop("_on_timeline")
    )


def _fill_exposure(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "was_filled": isnull("exposure"),
            "prediction": predicted_class(col("exposure")),
            "exposure": coalesce("exposure", lit(0.0)),
        }
    )


@dataclass(frozen=True)
class Submission:
    """A model's `signals` (`symbol`, `ts`, `exposure`) and optional `labels` (`symbol`, `ts`, `true_label`)."""

    signals: DataFrame
    labels: DataFrame | None = None
    positive_label: int = 1

    def __post_init__(self) -> None:
        require_columns(self.signals, [*BAR_SERIES.columns, "exposure"], "signal")
        if self.positive_label not in (0, 1):
            raise ValueError(
                f"positive_label must be 0 or 1, not {self.positive_label!r}"
            )


def align_submissions(
    market: DataFrame,
    submissions: Mapping[str, Submission],
    prices: DataFrame | None = None,
) -> DataFrame:
    """Build aligned timelines for unregistered models, passed as submissions keyed by model name.

    `market` must have `ret` and may have a shared `true_label`. Every model is evaluated on all of its rows. All inputs
    must be unique by symbol and timestamp. Raises `ValueError` if `prices` is given and its timestamps do not match.
    """
    if prices is not None:
        validate_timelines_match(market, prices)
    join_keys = list(BAR_SERIES.columns)
    shared_label = col("true_label") if "true_label" in market.columns else lit(None)
    timeline_df = market.withColumns(
        {"ret": nan_to_null("ret"), "true_label": shared_label.cast("int")}
    )

    def align_submission(name: str, submission: Submission) -> DataFrame:
        df = timeline_df
        if submission.labels is not None:
            df = df.drop("true_label").join(
                submission.labels.select(*join_keys, "true_label"), join_keys, "left"
            )
        run_columns = {
            "model": lit(name),
            "positive_label": lit(submission.positive_label),
        }
        signals = submission.signals.withColumn("exposure", nan_to_null("exposure"))
        return _fill_exposure(
            df.withColumns(run_columns).join(
                signals.select(*join_keys, "exposure"), join_keys, "left"
            )
        )

    return reduce(
        DataFrame.unionByName,
        (
            align_submission(name, submission)
            for name, submission in submissions.items()
        ),
    )


def find_timestamp_mismatches(returns: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the timestamps between each symbol's first and last return that have `no_price` or `no_return`.

    Either input may contain duplicate timestamps.
    """
    timestamps_df = returns.select(
        *BAR_SERIES.columns, lit(True).alias("is_return")
    ).unionByName(prices.select(*BAR_SERIES.columns, lit(False).alias("is_return")))
    has_return = col("has_return")
    has_price = col("has_price")
    return_ts = when(has_return, col("ts"))
    in_return_range = col("ts").between(
        F.min(return_ts).over(BAR_SERIES.whole()),
        F.max(return_ts).over(BAR_SERIES.whole()),
    )
    return (
        timestamps_df.groupBy(*BAR_SERIES.columns)
        .agg(
            bool_or("is_return").alias("has_return"),
            bool_or(~col("is_return")).alias("has_price"),
        )
        .withColumn("judged", in_return_range)
        .filter(col("judged") & (has_return != has_price))
        .select(
            *BAR_SERIES.columns,
            when(has_return, "no_price").otherwise("no_return").alias("problem"),
        )
    )


def validate_timelines_match(returns: DataFrame, prices: DataFrame) -> None:
    """Raise `ValueError` if `find_timestamp_mismatches` returns any rows."""
    if mismatch := find_timestamp_mismatches(returns, prices).first():
        raise ValueError(
            f"returns and prices differ in time: {mismatch.problem} for {mismatch.symbol} at {mismatch.ts}"
        )


def validate_price_coverage(returns: DataFrame, prices: DataFrame) -> None:
    """Raise `ValueError` if any return has no price for the same symbol and timestamp."""
    if (
        mismatch := returns.join(prices, list(BAR_SERIES.columns), "left_anti")
        .select(*BAR_SERIES.columns)
        .first()
    ):
        raise ValueError(
            f"returns and prices differ in time: no_price for {mismatch.symbol} at {mismatch.ts}"
        )


def filter_by_model(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose `model` equals `name`. Raises `KeyError` if there are none."""
    model_df = df.filter(col("model") == name)
    if model_df.isEmpty():
        raise KeyError(f"no such model: {name!r}")
    return model_df
