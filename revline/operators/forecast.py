"""Multiplicative Holt-Winters forecasts for every series of a report at once.

Each series is one row: its quarterly history as an array. Starting values,
the smoothing recurrence and the predictions are SQL higher-order functions
(``aggregate``/``transform``) evaluated per row on the executors, so the cost
grows with the number of series and the work spreads over all partitions.
The scenarios are attached by exploding a literal array, never by a join. Only the parameter fit, which tries hundreds of
sets for every series, runs the recurrence over NumPy matrices of series by parameters.

Definition, for a series y[0..n-1], season length L, K = n div L whole
seasons and lead m (alpha smooths the level, beta the season, gamma the trend):

* S[1] = y[0];  B[1] = sum_{j<L} (y[L+j] - y[j]) / L^2
* I[j] = mean_k ( y[kL+j] / mean(y[kL .. kL+L-1]) ) for j < L
* for 2 <= i < n:
  S[i] = alpha*y[i]/I[i-L] + (1-alpha)(S[i-1]+B[i-1])   (without /I[i-L] while i < L)
  B[i] = gamma(S[i]-S[i-1]) + (1-gamma) B[i-1]
  I[i] = beta*y[i]/S[i] + (1-beta) I[i-L]               (i >= L)
* F[m+1] = (S[1] + m B[1]) I[1];  F[i+m] = (S[i] + m B[i]) I[i-L+m] for i >= 2;
  slots below m+1 are 0.

A zero divisor or a non-finite value nulls the states of that series only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revline.functions import parsing, periods
from revline.settings import BASELINE, CUMULATIVE_SUFFIX, QUARTER_SUFFIX, TSC, ForecastSettings, Scenario

DEFAULTS = ForecastSettings()
#: Series in one matrix of a parameter fit; it takes about 200 KB for each under the default grid.
SERIES_AT_ONCE = 256


def dense_series(quarterly: DataFrame, keys: Sequence[str] = (),
                 settings: ForecastSettings = DEFAULTS,
                 label: str = BASELINE + QUARTER_SUFFIX) -> DataFrame:
    """Per series key: y = the label's quarterly values over the history, 0 where missing.

    Every key present in ``quarterly`` gets a row. One hash aggregation with
    one conditional sum per history slot; nothing is collected.
    """
    slot = periods.quarter_index(F.col("period"), settings.history_start)
    is_label = (F.col("basis") == label) & (F.col("portfolio") == "")
    values = [F.coalesce(F.sum(F.when(is_label & (slot == i), F.col("net_value").cast("double"))), F.lit(0.0))
              for i in range(settings.quarters)]
    return quarterly.groupBy(*keys).agg(F.array(*values).alias("y"))


def tsc_offset(quarterly: DataFrame, keys: Sequence[str] = (),
               settings: ForecastSettings = DEFAULTS,
               label: str = TSC + QUARTER_SUFFIX) -> DataFrame:
    """Per series key: the TSC quarterly value of the history's first quarter, 0 if none.

    Matched by quarter, whatever month labels the quarterly row.
    """
    slot = periods.quarter_index(F.col("period"), settings.history_start)
    hit = (F.col("basis") == label) & (F.col("portfolio") == "") & (slot == 0)
    return quarterly.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(hit, F.col("net_value"))), F.lit(0)).cast(parsing.AMOUNT).alias("tsc_offset"))


def forecast_inputs(quarterly: DataFrame, keys: Sequence[str] = (),
                    settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Series and TSC offset of every key, in one aggregation."""
    slot = periods.quarter_index(F.col("period"), settings.history_start)
    base = (F.col("basis") == BASELINE + QUARTER_SUFFIX) & (F.col("portfolio") == "")
    tsc = (F.col("basis") == TSC + QUARTER_SUFFIX) & (F.col("portfolio") == "") & (slot == 0)
    values = [F.coalesce(F.sum(F.when(base & (slot == i), F.col("net_value").cast("double"))), F.lit(0.0))
              for i in range(settings.quarters)]
    return quarterly.groupBy(*keys).agg(
        F.array(*values).alias("y"),
        F.coalesce(F.sum(F.when(tsc, F.col("net_value"))), F.lit(0)).cast(parsing.AMOUNT).alias("tsc_offset"))


def _check(settings: ForecastSettings) -> tuple[int, int, int, int]:
    n, L, m = settings.quarters, settings.season_length, settings.lead
    if n < 2 * L or not 1 <= m <= L:
        raise ValueError("Holt-Winters needs at least two whole seasons and 1 <= lead <= season length")
    return n, L, n // L, m


def _level_expr() -> str:
    return "y[0]"


def _trend_expr(L: int) -> str:
    return f"aggregate(sequence(0, {L - 1}), 0D, (a, j) -> a + (y[{L} + j] - y[j])) / {L * L}D"


def _season_expr(L: int, K: int) -> str:
    means = f"transform(sequence(0, {K - 1}), k -> aggregate(slice(y, k * {L} + 1, {L}), 0D, (a, v) -> a + v) / {L}D)"
    return (f"transform(sequence(0, {L - 1}), j -> aggregate(sequence(0, {K - 1}), 0D, "
            f"(a, k) -> a + try_divide(y[k * {L} + j], ({means})[k])) / {K}D)")


def series_level_trend(series: DataFrame, keys: Sequence[str] = (),
                       settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Starting level y[0] and year-over-year starting trend of every series."""
    _, L, _, _ = _check(settings)
    return series.select(*keys, F.expr(_level_expr()).alias("level"), F.expr(_trend_expr(L)).alias("trend"))


def seasonal_indices(series: DataFrame, keys: Sequence[str] = (),
                     settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Each season's average ratio to its year's mean: one row per key and season."""
    _, L, K, _ = _check(settings)
    return series.select(*keys, F.posexplode(F.expr(_season_expr(L, K))).alias("season", "seasonal_index"))


def _with_scenarios(series: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    lit = F.array(*[F.struct(F.lit(s.name).alias("name"), F.lit(float(s.level)).alias("alpha"),
                             F.lit(float(s.season)).alias("beta"), F.lit(float(s.trend)).alias("gamma"),
                             F.lit(float(s.uplift)).alias("uplift"))
                    for s in scenarios])
    return series.withColumn("sc", F.explode(lit))


def _start_expr(L: int, K: int) -> str:
    """Level, trend and seasons before the first step; they depend on the series alone."""
    return (f"named_struct('s', array(CAST(NULL AS DOUBLE), {_level_expr()}), "
            f"'b', array(CAST(NULL AS DOUBLE), {_trend_expr(L)}), 'i', {_season_expr(L, K)})")


def _states_expr(n: int, L: int, K: int) -> str:
    init = _start_expr(L, K)
    level = (f"CASE WHEN t >= {L} THEN try_divide(sc.alpha * y[t], acc.i[t - {L}]) ELSE sc.alpha * y[t] END"
             f" + (1D - sc.alpha) * (acc.s[t - 1] + acc.b[t - 1])")
    step = (f"(acc, t) -> transform(array({level}), s -> named_struct("
            f"'s', concat(acc.s, array(s)), "
            f"'b', concat(acc.b, array(sc.gamma * (s - acc.s[t - 1]) + (1D - sc.gamma) * acc.b[t - 1])), "
            f"'i', CASE WHEN t >= {L} THEN concat(acc.i, array(try_divide(sc.beta * y[t], s)"
            f" + (1D - sc.beta) * acc.i[t - {L}])) ELSE acc.i END))[0]")
    return f"aggregate(sequence(2, {n - 1}), {init}, {step})"


def _valid_expr() -> str:
    vals = "concat(slice(st.s, 2, size(st.s) - 1), slice(st.b, 2, size(st.b) - 1), st.i)"
    return (f"NOT exists({vals}, x -> x IS NULL OR isnan(x) OR x = CAST('Infinity' AS DOUBLE)"
            f" OR x = CAST('-Infinity' AS DOUBLE))")


def fitted_states(series: DataFrame, keys: Sequence[str] = (),
                  settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Per key and scenario: the state arrays S, B and I, or null on a bad divisor."""
    n, L, K, _ = _check(settings)
    st = _with_scenarios(series, settings.scenarios).withColumn("st", F.expr(_states_expr(n, L, K)))
    return st.withColumn("st", F.when(F.expr(_valid_expr()), F.col("st")))


def holt_winters_states(series: DataFrame, keys: Sequence[str] = (),
                        settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """One row per key, scenario and step: level S, trend B and season I."""
    n, _, _, _ = _check(settings)
    st = fitted_states(series, keys, settings)
    steps = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step")
    return st.select(*keys, F.col("sc.name").alias("scenario"), "st", steps).select(
        *keys, "scenario", "step",
        F.expr("CASE WHEN step >= 1 THEN st.s[step] END").alias("level"),
        F.expr("CASE WHEN step >= 1 THEN st.b[step] END").alias("trend"),
        F.expr("st.i[step]").alias("season"))


def _forecast_expr(n: int, L: int, m: int) -> str:
    """Array F[0 .. n-1+m] of fixed-lead predictions from the state arrays."""
    return (f"transform(sequence(0, {n - 1 + m}), t -> CASE "
            f"WHEN st IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN t = {m + 1} THEN (st.s[1] + {m}D * st.b[1]) * st.i[1] "
            f"WHEN t - {m} >= 2 AND t - {m} + {m} >= {L} "
            f"THEN (st.s[t - {m}] + {m}D * st.b[t - {m}]) * st.i[t - {m} - {L} + {m}] "
            f"ELSE 0D END)")


def holt_winters_forecast(series: DataFrame, keys: Sequence[str] = (),
                          settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """One row per key, scenario and slot t = 0 .. n-1+lead: the prediction F[t]."""
    n, L, _, m = _check(settings)
    st = fitted_states(series, keys, settings)
    return st.select(*keys, F.col("sc.name").alias("scenario"),
                     F.posexplode(F.expr(_forecast_expr(n, L, m))).alias("slot", "forecast"))


def scenario_forecast(inputs: DataFrame, keys: Sequence[str] = (),
                      settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Per key and scenario: uplift + TSC offset + F[n], dated the quarter after the history.

    ``inputs`` carries ``y`` and ``tsc_offset`` per key (see ``forecast_inputs``).
    """
    n, L, _, m = _check(settings)
    st = fitted_states(inputs, keys, settings)
    target = F.add_months(F.lit(settings.history_start).cast("date"), 3 * n)
    fn = F.expr(f"({_forecast_expr(n, L, m)})[{n}]")
    return st.select(*keys, target.alias("period"),
                     (F.col("sc.uplift") + F.col("tsc_offset").cast("double") + fn).alias("net_value"),
                     F.lit(False).alias("is_tsc"), F.lit(False).alias("is_peak"),
                     F.col("sc.name").alias("basis"), F.lit("").alias("portfolio"))


def to_cents(c):
    """A double rounded half up to cents, as decimal(18,2)."""
    return F.round(c, 2).cast(parsing.AMOUNT)


def _fits(y: np.ndarray, level: np.ndarray, trend: np.ndarray, season: np.ndarray, parameters: np.ndarray,
          settings: ForecastSettings) -> tuple[np.ndarray, np.ndarray]:
    """Squared error and next forecast of each series under each parameter set, one step at a time for all at once.

    Series are rows. ``parameters`` has an (alpha, beta, gamma) for every column, or for every row and column. The states
    and predictions are those of ``fitted_states``; the error is infinite where one of the states is not a number.
    """
    n, L, _, m = _check(settings)
    alpha, beta, gamma = np.moveaxis(parameters, -1, 0)
    shape = np.broadcast_shapes(alpha.shape, (len(y), 1))
    s, b = ([None, np.broadcast_to(x[:, None], shape)] for x in (level, trend))
    i = [np.broadcast_to(season[:, k:k + 1], shape) for k in range(season.shape[1])]
    for t in range(2, n):
        now = y[:, t:t + 1]
        s.append((alpha * now / i[t - L] if t >= L else alpha * now) + (1 - alpha) * (s[t - 1] + b[t - 1]))
        b.append(gamma * (s[t] - s[t - 1]) + (1 - gamma) * b[t - 1])
        if t >= L:
            i.append(beta * now / s[t] + (1 - beta) * i[t - L])

    def predicted(t: int) -> np.ndarray:
        if t == m + 1:
            return (s[1] + m * b[1]) * i[1]
        return (s[t - m] + m * b[t - m]) * i[t - L] if t - m >= 2 and t >= L else np.zeros(shape)

    error = sum((predicted(t) - y[:, t:t + 1]) ** 2 for t in range(L, n))
    finite = np.all([np.isfinite(x) for x in (*s[1:], *b[1:], *i)], 0)
    return np.where(finite & ~np.isnan(error), error, np.inf), predicted(n)


def _best_fits(y: np.ndarray, level: np.ndarray, trend: np.ndarray, season: np.ndarray, grid: np.ndarray, step: float,
               settings: ForecastSettings) -> np.ndarray:
    """alpha, beta, gamma, squared error and next forecast of each series' best fit."""
    row = np.arange(len(y))
    error, _ = _fits(y, level, trend, season, grid, settings)
    around = np.array(list(product((-step, 0.0, step), repeat=3)))
    near = np.clip(grid[error.argmin(1)][:, None] + around, step / 2, 1 - step / 2)
    error, forecast = _fits(y, level, trend, season, near, settings)
    best = error.argmin(1)
    return np.column_stack([near[row, best], error[row, best], forecast[row, best]])


def fit_smoothing_parameters(series: DataFrame, keys: Sequence[str] = (),
                             settings: ForecastSettings = DEFAULTS,
                             grid: Sequence[float] = tuple(k / 10 for k in range(1, 10)),
                             step: float = 0.05) -> DataFrame:
    """Per series: smoothing parameters (alpha level, beta season, gamma trend)
    fitted to its own history, with the in-sample error and the next-quarter
    prediction they give. All are null for a series without a usable fit.

    The fit minimises the squared error of the in-sample fixed-lead
    predictions: over every point of the grid, then over the 27 points one
    ``step`` around each series' best. Series need no shuffle: each Arrow batch
    is a matrix of series by parameters, through which the recurrence runs once.
    """
    n, L, K, _ = _check(settings)
    points = np.array(list(product(map(float, grid), repeat=3)))
    fitted = ["alpha_level", "beta_season", "gamma_trend", "sse", "next_forecast"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers(column: pa.Array) -> np.ndarray:
            return column.cast(pa.float64()).to_numpy(zero_copy_only=False)

        for batch in (b.slice(k, SERIES_AT_ONCE) for b in batches for k in range(0, b.num_rows, SERIES_AT_ONCE)):
            y, season = (numbers(batch[c].flatten()).reshape(batch.num_rows, -1) for c in ("_y", "_season"))
            with np.errstate(all="ignore"):
                found = _best_fits(y, numbers(batch["_level"]), numbers(batch["_trend"]), season, points, step, settings)
            unusable = ~np.isfinite(found[:, fitted.index("sse")])
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keys), *(pa.array(c, mask=unusable) for c in found.T)], [*keys, *fitted])

    started = series.select(*keys, F.col("y").alias("_y"), F.expr(_level_expr()).alias("_level"),
                            F.expr(_trend_expr(L)).alias("_trend"), F.expr(_season_expr(L, K)).alias("_season"))
    schema = StructType([started.schema[k] for k in keys] + [StructField(c, DoubleType()) for c in fitted])
    scored = n - L
    return started.mapInArrow(fit, schema).select(
        *keys, *fitted[:4], F.sqrt(F.col("sse") / scored).alias("rmse"), F.lit(scored).alias("points"), "next_forecast")


def forecast_report(quarter_rows: DataFrame, keys: Sequence[str] = (),
                    settings: ForecastSettings = DEFAULTS, exact: bool = False) -> DataFrame:
    """Quarter report rows, running baseline totals and the scenario rows in cents.

    One pass over the quarter rows: windows per key give every row its key's
    series and TSC offset, and the running total of its label; each row then
    emits itself, its running-total row (baseline quarters) and, for the
    key's first row only, the scenario rows. All windows cluster by the keys,
    so the plan has one exchange, and the quarter rows are computed once.
    A report without keys has its scenario rows even if there are no quarter rows.
    With ``exact``, ``exact_value`` carries each scenario's unrounded double.
    """
    n, L, K, m = _check(settings)
    cols = [*keys, "period", "net_value", "is_tsc", "is_peak", "basis", "portfolio"]
    slot = periods.quarter_index(F.col("period"), settings.history_start)
    base = (F.col("basis") == BASELINE + QUARTER_SUFFIX) & (F.col("portfolio") == "")
    tsc = (F.col("basis") == TSC + QUARTER_SUFFIX) & (F.col("portfolio") == "") & (slot == 0)
    per_key = Window.partitionBy(*keys)
    running = (Window.partitionBy(*keys, "basis", "portfolio").orderBy("period")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = Window.partitionBy(*keys).orderBy("_is_row", "basis", "portfolio", "period")
    rows = quarter_rows.select(*cols, F.lit(True).alias("_is_row"))
    if not keys:
        carrier = rows.sparkSession.range(0, 1, 1, 1).select(
            *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols), F.lit(False).alias("_is_row"))
        rows = rows.unionByName(carrier)
    r = (rows
         .withColumn("y", F.array(*[F.coalesce(F.sum(F.when(base & (slot == i), F.col("net_value").cast("double")))
                                               .over(per_key), F.lit(0.0)) for i in range(n)]))
         .withColumn("tsc_offset", F.coalesce(F.sum(F.when(tsc, F.col("net_value"))).over(per_key), F.lit(0))
                     .cast(parsing.AMOUNT))
         .withColumn("_cum", F.sum("net_value").over(running).cast(parsing.AMOUNT))
         .withColumn("_first", F.row_number().over(first) == 1))
    kind = F.explode(F.array_compact(F.array(
        F.when(F.col("_is_row"), F.lit("row")), F.when(base, F.lit("cum")),
        *[F.when(F.col("_first"), F.lit(f"s{i}")) for i in range(len(settings.scenarios))])))
    r = r.withColumn("_kind", kind)
    is_fc = F.col("_kind").startswith("s")
    sc_type = "struct<name:string,alpha:double,beta:double,gamma:double,uplift:double>"
    scen = F.when(F.col("_kind") == "row", F.lit(None).cast(sc_type))
    for i, s in enumerate(settings.scenarios):
        scen = scen.when(F.col("_kind") == f"s{i}", F.struct(
            F.lit(s.name).alias("name"), F.lit(float(s.level)).alias("alpha"), F.lit(float(s.season)).alias("beta"),
            F.lit(float(s.trend)).alias("gamma"), F.lit(float(s.uplift)).alias("uplift")))
    r = r.withColumn("sc", scen)
    r = r.withColumn("st", F.when(is_fc, F.expr(_states_expr(n, L, K))))
    r = r.withColumn("st", F.when(F.expr(_valid_expr()), F.col("st")))
    value = F.col("sc.uplift") + F.col("tsc_offset").cast("double") + F.expr(f"({_forecast_expr(n, L, m)})[{n}]")
    r = r.withColumn("_value", F.when(is_fc, value))
    target = F.add_months(F.lit(settings.history_start).cast("date"), 3 * n)
    out = r.select(
        *keys,
        F.when(is_fc, target).otherwise(F.col("period")).alias("period"),
        F.when(is_fc, to_cents(F.col("_value"))).when(F.col("_kind") == "cum", F.col("_cum"))
         .otherwise(F.col("net_value")).cast(parsing.AMOUNT).alias("net_value"),
        F.when(is_fc, F.lit(False)).otherwise(F.col("is_tsc")).alias("is_tsc"),
        F.when(is_fc, F.lit(False)).otherwise(F.col("is_peak")).alias("is_peak"),
        F.when(is_fc, F.col("sc.name")).when(F.col("_kind") == "cum", F.lit(BASELINE + CUMULATIVE_SUFFIX))
         .otherwise(F.col("basis")).alias("basis"),
        F.when(F.col("_kind") == "row", F.col("portfolio")).otherwise(F.lit("")).alias("portfolio"),
        F.col("_value").alias("exact_value"))
    return out if exact else out.drop("exact_value")
