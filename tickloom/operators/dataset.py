"""Build classifier training data from indicators: labeling, time-based train/test split, and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tickloom.folders import materialize
from tickloom.functions.metrics import as_indicator
from tickloom.functions.periods import TimeLike, time_literal
from tickloom.functions.series import BAR_SERIES, SeriesSpec, quoted
from tickloom.operators.indicators import (
    CLOSE,
    FEATURES,
    LONGEST_WARMUP_FEATURES,
    add_simple_return,
    add_standard_indicators,
)
from tickloom.operators.long_series import (
    CUMULATIVE,
    SUM,
    UNBOUNDED,
    WindowAggregate,
    add_window_aggregates,
)
from tickloom.validation import require_columns, require_train_ratio

TARGET = "target_up_1d"
TRAIN, TEST = "train", "test"
TRAIN_RATIO = 0.7

# A move is labeled strong when the next bar's absolute return exceeds this threshold.
STRONG_MOVE_THRESHOLD = 0.005

# A standard deviation below this is floating-point noise on a constant feature, which is centered but not scaled.
MIN_STDDEV = 1e-10

_MARKET_TIME_SERIES = SeriesSpec((), ("ts",))


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return col("split") == name


def add_direction_label(
    df: DataFrame,
    target: str = TARGET,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add `tomorrow_close` and the target: 1 if the next price is strictly higher, else 0 (including the last row)."""
    require_columns(df, [price], "price")
    with_next_close = df.withColumn(
        "tomorrow_close", lead(price).over(series.ordered())
    )
    return with_next_close.withColumn(
        target, as_indicator(col("tomorrow_close") > col(price))
    )


def add_strong_move_labels(
    df: DataFrame, threshold: float = STRONG_MOVE_THRESHOLD, *, price: str = CLOSE
) -> DataFrame:
    """Add `strong_buy` and `strong_sell`: 1 where the next bar rises or falls by more than `threshold`."""
    require_columns(df, [price, "tomorrow_close"], "price")
    next_return = try_divide("tomorrow_close", price) - 1
    return df.withColumns(
        {
            "strong_buy": as_indicator(next_return > threshold),
            "strong_sell": as_indicator(next_return < -threshold),
        }
    )


def _train_size(n_rows: Column, ratio: float) -> Column:
    """Return the training row count, floored in double precision, so 90 rows at 0.7 give 62 rather than 63."""
    require_train_ratio(ratio)
    return floor(n_rows * float(ratio))


def add_split(
    df: DataFrame, ratio: float = TRAIN_RATIO, *, series: SeriesSpec = BAR_SERIES
) -> DataFrame:
    """Add `split`: `train` for the earliest `ratio` of each series' rows and `test` for the rest."""
    n_train = _train_size(count("*").over(series.whole()), ratio)
    return df.withColumn(
        "split",
        when(row_number().over(series.ordered()) <= n_train, TRAIN).otherwise(TEST),
    )


def to_training_rows(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    ratio: float = TRAIN_RATIO,
    target: str = TARGET,
    *,
    price: str = CLOSE,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Add labels, recompute `return_1d`, drop rows with any missing value, and assign the train/test split.

    Labels and returns are computed before rows are dropped, so they always refer to the actual adjacent bar.
    """
    require_columns(df, features, "feature")
    return (
        df.transform(add_direction_label, target, price=price, series=series)
        .transform(add_simple_return, price=price, series=series)
        .dropna()
        .transform(add_split, ratio, series=series)
    )


def build_training_rows_from_bars(
    bars: DataFrame,
    features: Sequence[str] = FEATURES,
    ratio: float = TRAIN_RATIO,
    *,
    price: str = CLOSE,
) -> DataFrame:
    """Build training rows with the standard indicators, keeping only the input's key, price and feature columns."""
    features_df = add_standard_indicators(
        add_direction_label(bars, price=price), price=price
    )
    require_columns(features_df, features, "feature")
    extra_features = [
        name for name in features if name.lower() not in (price.lower(), *FEATURES)
    ]
    complete_df = features_df.dropna(
        subset=[*LONGEST_WARMUP_FEATURES, *extra_features, "tomorrow_close"]
    )
    return add_split(
        complete_df.select(
            *BAR_SERIES.columns,
            price,
            *FEATURES,
            *extra_features,
            "tomorrow_close",
            TARGET,
        ),
        ratio,
    )


def compute_split_points(
    df: DataFrame, series: SeriesSpec, ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Compute the train/test boundary that `add_split` would use, for series of any length.

    Returns one row per series with `n_train`, `n_test`, and the structs `last_train` and `first_test`, which hold
    the ordering columns of the rows on either side of the boundary.
    """
    row_no = col("_row_no")
    n_train = _train_size(col("_n_rows"), ratio)
    counts = {
        "_row_no": WindowAggregate(SUM, lit(1), CUMULATIVE),
        "_n_rows": WindowAggregate(SUM, lit(1), UNBOUNDED),
    }
    sort_key = struct(*series.order)
    return (
        add_window_aggregates(df.select(*series.columns), series, counts)
        .filter(row_no.between(n_train, n_train + 1))
        .groupBy(*series.keys)
        .agg(
            F.max(n_train).alias("n_train"),
            F.max(col("_n_rows") - n_train).alias("n_test"),
            F.max(when(row_no == n_train, sort_key)).alias("last_train"),
            F.max(sort_key).alias("first_test"),
        )
    )


def compute_shared_cutoff(df: DataFrame, ratio: float = TRAIN_RATIO) -> Column:
    """Return the first test timestamp of a split across all symbols, as a scalar subquery.

    Rows are pre-aggregated by timestamp, so the running total processes only one row per calendar day.
    """
    counts_by_ts = df.groupBy("ts").count()
    n_train = _train_size(F.sum("count").over(_MARKET_TIME_SERIES.whole()), ratio)
    is_test = F.sum("count").over(_MARKET_TIME_SERIES.so_far()) > n_train
    return (
        counts_by_ts.select(when(is_test, col("ts")).alias("ts"))
        .agg(F.min("ts"))
        .scalar()
    )


def to_causal_training_rows(
    df: DataFrame, ratio: float = TRAIN_RATIO, cutoff: TimeLike | None = None
) -> DataFrame:
    """Like `to_training_rows`, but split all symbols at one cutoff (default: `compute_shared_cutoff`).

    Rows at or after the cutoff go to the test set. To prevent label leakage, an earlier row goes to the training
    set only if its next bar, which determines its label, is at or before the cutoff; otherwise it is dropped.
    """
    labeled_df = materialize(
        to_training_rows(
            df.withColumn("_labelled_at", lead("ts").over(BAR_SERIES.ordered())),
            ratio=ratio,
        )
    )
    with_cutoff = labeled_df.withColumn(
        "_cutoff",
        (
            compute_shared_cutoff(labeled_df, ratio)
            if cutoff is None
            else time_literal(cutoff)
        ),
    )
    split = when(col("ts") >= col("_cutoff"), TEST).when(
        col("_labelled_at") <= col("_cutoff"), TRAIN
    )
    return (
        with_cutoff.withColumn("split", split)
        .dropna(subset="split")
        .drop("_labelled_at", "_cutoff")
    )


def add_feature_array(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add `features`: the named columns as one array of doubles, in the order given."""
    require_columns(df, features, "feature")
    return df.withColumn(
        "features", array(*(col(name).cast("double") for name in features))
    )


def standardize_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    series: SeriesSpec = BAR_SERIES,
) -> DataFrame:
    """Standardize features using the mean and population standard deviation of each series' training rows."""
    require_columns(df, features, "feature")
    over_clause = series.over(
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )

    def standardize(column: str) -> Column:
        train_value = f"if(split = '{TRAIN}', {column}, NULL)"
        mean = f"avg({train_value}) {over_clause}"
        stddev = f"stddev_pop({train_value}) {over_clause}"
        return expr(f"({column} - {mean}) / if({stddev} < {MIN_STDDEV}, 1, {stddev})")

    return df.withColumns({name: standardize(quoted(name)) for name in features})
