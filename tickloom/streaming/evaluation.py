"""Streaming jobs that maintain metrics for registered models. All feeds except the streamed one must be static."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, lit

from tickloom.folders import resolve_output_folder
from tickloom.functions.compounding import compound_growth
from tickloom.functions.metrics import (
    CONFUSION_CELLS,
    accuracy,
    as_indicator,
    predicted_class,
)
from tickloom.functions.series import BAR_SERIES, RUN_SERIES
from tickloom.operators import alignment
from tickloom.operators.classification import LABEL, compute_confusion_counts
from tickloom.operators.joins import build_key_prefilter
from tickloom.sources import inputs
from tickloom.sources.feeds import SCHEMAS, read_feed
from tickloom.storage.partitioning import BY_SYMBOL, BY_YEAR
from tickloom.storage.table import Table, is_newer_than_stored, add_stored_counts
from tickloom.streaming.runner import run_stream

_EQUITY_SCHEMA = (
    "model string, symbol string, n_returns bigint, last_ts timestamp_ntz, equity_strategy double, "
    "equity_buy_hold double"
)


def stream_model_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the `scoreboard` table of per-run confusion counts and accuracy from a stream of signals.

    The `predictions` table holds the current prediction for each labelled row, initially 0 (flat). When a signal
    changes a prediction, the row moves from its old confusion matrix cell to the new one.
    """
    out = resolve_output_folder(spark, out_dir)
    predictions = Table(out / "predictions", alignment.SIGNAL_KEY, partitioning=BY_YEAR)
    scoreboard = Table(out / "scoreboard", RUN_SERIES.keys, partitioning=BY_SYMBOL)
    if not scoreboard.exists:
        labelled = (
            inputs.labels(spark, data_dir)
            .filter(isnotnull(LABEL))
            .select("run_id", "ts", *RUN_SERIES.keys, LABEL)
        )
        initial_predictions = labelled.withColumns(
            {"signal_seq": lit(None).cast("bigint"), "prediction": lit(0)}
        )
        scoreboard.upsert(
            compute_confusion_counts(
                predictions.upsert(initial_predictions, "flat")
            ).withColumn("accuracy", accuracy())
        )

    def process_batch(signals: DataFrame, label: str) -> None:
        incoming_signals = predictions.with_stored(
            alignment.get_latest_signals(signals)
        )
        updates = incoming_signals.filter(
            isnotnull("stored") & is_newer_than_stored("signal_seq")
        ).select(
            *alignment.SIGNAL_KEY,
            *(f"stored.{name}" for name in (*RUN_SERIES.keys, LABEL)),
            "signal_seq",
            predicted_class(col("exposure")).alias("prediction"),
            col("stored.prediction").alias("_previous"),
        )
        deltas = _compute_confusion_deltas(predictions.upsert(updates, label))
        counts = scoreboard.with_stored(deltas).withColumns(
            add_stored_counts(*CONFUSION_CELLS)
        )
        scoreboard.upsert(
            counts.drop("stored").withColumn("accuracy", accuracy()), label
        )

    run_stream(data_dir, "model_signals", out, process_batch, **options)
    return scoreboard.read()


def _compute_confusion_deltas(updated_predictions: DataFrame) -> DataFrame:
    """Compute the net change in each confusion matrix count per run."""
    delta_exprs = []
    for name, (actual, predicted) in CONFUSION_CELLS.items():
        is_in_cell, was_in_cell = (
            as_indicator((col(LABEL) == actual) & (col(c) == predicted))
            for c in ("prediction", "_previous")
        )
        delta_exprs.append(F.sum(is_in_cell - was_in_cell).alias(name))
    return updated_predictions.groupBy(*RUN_SERIES.keys).agg(*delta_exprs)


def stream_equity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Maintain the `equity` table of per-run strategy and buy-and-hold equity from a stream of realized returns.

    Compounding is order-independent, so each return is applied when it first arrives. The `returns` table is used
    to deduplicate across batches. The current runs are written once to `runs`, and each batch reads only the
    partitions for its own symbols.
    """
    out = resolve_output_folder(spark, out_dir)
    seen_returns = Table(out / "returns", (), SCHEMAS["realized_returns"], BY_YEAR)
    equity = Table(out / "equity", RUN_SERIES.keys, _EQUITY_SCHEMA, BY_SYMBOL)
    runs = Table(out / "runs", RUN_SERIES.keys, partitioning=BY_SYMBOL)
    signals = read_feed(spark, data_dir, "model_signals")
    if not runs.exists:
        runs.upsert(inputs.runs(spark, data_dir))

    def process_batch(returns: DataFrame, label: str) -> None:
        non_null_returns = alignment.deduplicate_returns(returns).filter(
            isnotnull("ret")
        )
        new_returns = seen_returns.append(
            seen_returns.without_stored(non_null_returns, BAR_SERIES.columns), label
        )
        ts_prefilter = build_key_prefilter(new_returns.select("ts").distinct(), ["ts"])
        candidate_runs = runs.read_for(new_returns)
        positions = alignment.build_timelines(
            candidate_runs,
            new_returns,
            alignment.get_latest_signals(ts_prefilter(signals)),
        )
        batch_growth = positions.groupBy(*RUN_SERIES.keys).agg(
            count("*").alias("n_returns"),
            F.max("ts").alias("last_ts"),
            compound_growth(col("ret") * col("exposure")).alias("equity_strategy"),
            compound_growth(col("ret")).alias("equity_buy_hold"),
        )
        merge_exprs = {
            **add_stored_counts("n_returns"),
            "last_ts": greatest("last_ts", "stored.last_ts"),
            **{
                c: col(c) * coalesce(f"stored.{c}", lit(1.0))
                for c in ("equity_strategy", "equity_buy_hold")
            },
        }
        equity.upsert(
            equity.with_stored(batch_growth).withColumns(merge_exprs).drop("stored"),
            label,
        )

    run_stream(data_dir, "realized_returns", out, process_batch, **options)
    return equity.read()
