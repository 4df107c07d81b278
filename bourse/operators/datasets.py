"""Training sets built from the feature table, per asset and in date order.

"Usable" rows are feature rows with a positive close (after zero-filling a
missing close is 0).  Every step is a window over ``partitionBy("asset")``,
so one partitioning of the feature rows serves all of them.  (After the
grouped pandas EMA stage Spark no longer knows the rows are clustered by
asset and re-partitions once; feature tables built without MACD, or with
the window-function EMA engine, keep the indicators' partitioning.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.scaling import minmax_inverse as inverse_expr
from bourse.functions.scaling import minmax_scale as scale_expr
from bourse.operators.bars import series_window
from bourse.operators.indicators import FEATURES, feature_vector

# Hold-out sizes: the latest fifth of labelled rows is the test set; the
# first nine tenths of sequence samples train.  Integer arithmetic avoids
# float rounding in ceil(0.2 * n) and floor(0.9 * m).
TEST_NUMERATOR, TEST_DENOMINATOR = 1, 5
TRAIN_NUMERATOR, TRAIN_DENOMINATOR = 9, 10
TIMESTEPS = 10
SCALED_COLUMNS = (*FEATURES, "close")


def usable_rows(features_df: DataFrame) -> DataFrame:
    """Feature rows whose close is positive."""
    return features_df.filter(F.col("close") > 0)


def next_close_label(usable: DataFrame, key: str = "asset", order: str = "date",
                     with_vector: bool = True) -> DataFrame:
    """Each usable row with the next usable row's close as ``target``."""
    target = F.lead("close").over(series_window(key, order))
    labelled = usable.withColumn("target", target).filter(F.col("target").isNotNull())
    return labelled.withColumn("features", feature_vector()) if with_vector else labelled


def chronological_split(labelled: DataFrame, key: str = "asset", order: str = "date") -> DataFrame:
    """``rn`` in date order and ``split``: the last ceil(n/5) rows are 'test'."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    n_test = F.floor((n * TEST_NUMERATOR + (TEST_DENOMINATOR - 1)) / TEST_DENOMINATOR)
    return (labelled.withColumn("rn", F.row_number().over(series_window(key, order)))
            .withColumn("split", F.when(F.col("rn") > n - n_test, F.lit("test"))
                        .otherwise(F.lit("train"))))


def fit_minmax(rows: DataFrame, key: str = "asset", columns=SCALED_COLUMNS) -> DataFrame:
    """Per asset and column, the minimum (``lo``) and maximum (``hi``)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    wide = rows.groupBy(key).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__lo").alias("lo"),
                               F.col(f"{c}__hi").alias("hi")) for c in columns])
    return (wide.select(key, F.inline(pairs)))


def with_window_minmax(rows: DataFrame, key: str = "asset", columns=SCALED_COLUMNS) -> DataFrame:
    """Add ``<col>__lo`` / ``<col>__hi`` from the asset's own rows, without a join."""
    w = Window.partitionBy(key)
    cols = {}
    for c in columns:
        cols[f"{c}__lo"] = F.min(c).over(w)
        cols[f"{c}__hi"] = F.max(c).over(w)
    return rows.withColumns(cols)


def _scaled(c: str) -> Column:
    return scale_expr(F.col(c), F.col(f"{c}__lo"), F.col(f"{c}__hi"))


def minmax_scale(usable: DataFrame, key: str = "asset", order: str = "date",
                 features=FEATURES) -> DataFrame:
    """Features and close scaled into the asset's own range, unclipped.

    The parameters are fitted on the same rows, as window aggregates over the
    asset partition, so no join or extra shuffle is needed.
    """
    fitted = with_window_minmax(usable, key, columns=(*features, "close"))
    return fitted.select(key, order, "close",
                         F.array(*[_scaled(c) for c in features]).alias("features_scaled"),
                         _scaled("close").alias("close_scaled"),
                         F.col("close__lo").alias("close_lo"), F.col("close__hi").alias("close_hi"))


def minmax_inverse(scaled: DataFrame, key: str = "asset", order: str = "date") -> DataFrame:
    """Scaled closes mapped back with the close scaler; identity without one."""
    return scaled.select(key, order, "close", "close_scaled",
                         inverse_expr(F.col("close_scaled"), F.col("close_lo"),
                                      F.col("close_hi")).alias("restored"))


def build_sequences(scaled: DataFrame, key: str = "asset", order: str = "date",
                    steps: int = TIMESTEPS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Samples of the ``steps`` scaled feature rows before a row, and its scaled close.

    The window frame holds ``steps`` rows, so each sample is a bounded list.  Rows
    are counted before the lists are made, which no later step has to hold or sort.
    ``keep`` names further columns of the row to pass on.
    """
    w = series_window(key, order)
    m = F.count(F.lit(1)).over(Window.partitionBy(key)) - steps
    n_train = F.floor((m * TRAIN_NUMERATOR) / TRAIN_DENOMINATOR)
    history = F.collect_list("features_scaled").over(w.rowsBetween(-steps, -1))
    return (scaled.withColumn("_train", n_train)
            .withColumns({"_k": F.row_number().over(w), "x": history})
            .filter(F.col("_k") > steps)
            .select(key, order, "x", F.col("close_scaled").alias("y"),
                    F.when(F.col("_k") - steps <= F.col("_train"), F.lit("train"))
                    .otherwise(F.lit("validation")).alias("split"), *keep))


def latest_sequence(usable: DataFrame, key: str = "asset", order: str = "date",
                    steps: int = TIMESTEPS) -> DataFrame:
    """The last ``steps`` usable rows per asset, oldest first; shorter series give none.

    A ``row_number() <= steps`` filter keeps each group to ``steps`` rows
    before they are collected.
    """
    desc = Window.partitionBy(key).orderBy(F.col(order).desc())
    last = (usable.withColumn("_r", F.row_number().over(desc))
            .filter(F.col("_r") <= steps)
            .withColumn("_f", feature_vector()))
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("d"), F.col("_f").alias("f"))))
    latest = F.max_by(F.struct(F.col(order).alias("d"), F.col("close").alias("c")), F.col(order))
    return (last.groupBy(key)
            .agg(rows.alias("_rows"), latest.alias("_last"))
            .filter(F.size("_rows") == steps)
            .select(key, F.col("_last.d").alias("end_date"), F.col("_last.c").alias("last_close"),
                    F.transform("_rows", lambda r: r["f"]).alias("x")))


def build_transitions(usable: DataFrame, key: str = "asset", order: str = "date",
                      first_row: int = 11) -> DataFrame:
    """Offline experience: each acting row x position (0, 1) x action (Hold, Buy, Sell).

    Six generated rows per acting row (an ``inline`` of a literal array, not a
    join).  Reward is the return the new position earns to the next close.
    """
    w = series_window(key, order)
    staged = (usable.withColumn("state", feature_vector())
              .withColumns({"k": F.row_number().over(w),
                            "n": F.count(F.lit(1)).over(Window.partitionBy(key)),
                            "_next_close": F.lead("close").over(w),
                            "_next_state": F.lead(feature_vector()).over(w)})
              .filter((F.col("k") >= first_row) & (F.col("k") <= F.col("n") - 1)))
    combos = F.array(*[F.struct(F.lit(p).alias("position"), F.lit(a).alias("action"))
                       for p in (0, 1) for a in (0, 1, 2)])
    new_pos = (F.when(F.col("action") == 1, F.lit(1)).when(F.col("action") == 2, F.lit(0))
               .otherwise(F.col("position")))
    terminal = F.col("k") == F.col("n") - 1
    zeros = F.array(*[F.lit(0.0) for _ in FEATURES])
    return (staged.select("*", F.inline(combos))
            .select(key, order, "state", F.col("position").cast("int").alias("position"),
                    F.col("action").cast("int").alias("action"),
                    (new_pos * (F.col("_next_close") / F.col("close") - 1.0)).alias("reward"),
                    F.when(terminal, zeros).otherwise(F.col("_next_state")).alias("next_state"),
                    terminal.alias("terminal")))
