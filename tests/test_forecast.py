"""Holt-Winters: the published series gives the published values exactly;
a quarterly report laid out as a series matches its quarters."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from revline.operators import forecast, quarterly
from revline.plans import stores
from revline.plans.reports import forecast_report
from revline.settings import ForecastSettings
from revline.sources.tables import month_report

SERIES = [1558284.73, 1474831.80, 1448543.45, 1431204.73, 1591508.15, 1509666.01, 1500237.92, 1507316.87]
EXPECTED = {"Forecast Min": 1905821.2219514693, "Forecast Median": 1930329.36491979,
            "Forecast Max": 1954825.684380075}


@pytest.fixture()
def series(spark):
    return spark.createDataFrame([(1, SERIES, D("1184.74")), (2, [0.0] * 4 + SERIES[:4], D(0))],
                                 "k int, y array<double>, tsc_offset decimal(18,2)")


def test_starting_values(spark, series):
    lt = forecast.series_level_trend(series, ["k"]).where("k = 1").first()
    assert lt.level == 1558284.73 and lt.trend == pytest.approx(12241.515, abs=1e-9)
    idx = [r.seasonal_index for r in forecast.seasonal_indices(series, ["k"]).where("k = 1").orderBy("season").collect()]
    assert idx == [1.0481431555016898, 0.9931204304469594, 0.9811417538531384, 0.9775946601982121]


def test_report_without_quarters_has_its_scenarios(spark):
    quarters = spark.createDataFrame([], "period date, net_value decimal(18,2), is_tsc boolean, is_peak boolean, basis string, portfolio string")
    rows = forecast_report(quarters).collect()
    assert {tuple(r) for r in rows} == {(dt.date(2020, 1, 1), None, False, False, name, "") for name in EXPECTED} and len(rows) == 3


def test_scenarios_to_the_last_digit(spark, series):
    got = {r.basis: r.net_value for r in forecast.scenario_forecast(series, ["k"]).where("k = 1").collect()}
    assert got == EXPECTED


def test_zero_year_gives_null_for_that_series_only(spark, series):
    got = {(r.k, r.basis): r.net_value for r in forecast.scenario_forecast(series, ["k"]).collect()}
    assert all(got[(2, s)] is None for s in EXPECTED) and all(got[(1, s)] is not None for s in EXPECTED)
    states = forecast.holt_winters_states(series, ["k"]).where("k = 2")
    assert states.where("level IS NOT NULL OR season IS NOT NULL").count() == 0


def test_forecast_slots(spark, series):
    f = {(r.scenario, r.slot): r.forecast for r in forecast.holt_winters_forecast(series, ["k"]).where("k = 1").collect()}
    assert f[("Forecast Median", 0)] == f[("Forecast Median", 2)] == 0.0
    assert f[("Forecast Median", 8)] == 1629144.62491979


def test_golden_quarter_report_gives_published_forecast(spark):
    rows = []
    for i, v in enumerate(SERIES):
        y, q = 2018 + i // 4, i % 4
        rows.append((dt.date(y, 3 * q + 3, 1), D(str(v)).quantize(D("0.01")), False, False, "Basic Forecast Quartal", ""))
    rows.append((dt.date(2018, 3, 1), D("1184.74"), True, False, "TSC Quartal", ""))
    q = spark.createDataFrame(rows, "period date, net_value decimal(18,2), is_tsc boolean, is_peak boolean, "
                                    "basis string, portfolio string")
    rep = forecast_report(q, exact=True)
    got = {r.basis: r.exact_value for r in rep.where(F.col("exact_value").isNotNull()).collect()}
    assert got == EXPECTED
    cum = [r.net_value for r in quarterly.baseline_cumulative(q).orderBy("period").collect()]
    assert cum[-1] == D("12021593.66") and cum[1] == D("3033116.53")
    cents = {r.basis: r.net_value for r in rep.where("period = '2020-01-01'").collect()}
    assert cents["Forecast Median"] == D("1930329.36")


def squared_error(y, alpha, beta, gamma):
    """The in-sample error of one parameter set, step by step."""
    level, trend = [None, y[0]], [None, sum(y[4 + j] - y[j] for j in range(4)) / 16]
    season = [sum(y[k + j] / (sum(y[k:k + 4]) / 4) for k in (0, 4)) / 2 for j in range(4)]
    for t in range(2, 8):
        now = alpha * y[t] / (season[t - 4] if t >= 4 else 1) + (1 - alpha) * (level[t - 1] + trend[t - 1])
        trend.append(gamma * (now - level[t - 1]) + (1 - gamma) * trend[t - 1])
        level.append(now)
        if t >= 4:
            season.append(beta * y[t] / now + (1 - beta) * season[t - 4])
    lead = ForecastSettings().lead
    guess = [(level[t - lead] + lead * trend[t - lead]) * season[t - 4 if t > lead + 1 else 1]
             if t > lead else 0 for t in range(8)]
    return sum((guess[t] - y[t]) ** 2 for t in range(4, 8))


def test_fit_is_at_least_as_good_as_the_whole_grid(spark):
    histories = {1: [9.0, 7.0, 8.0, 14.0, 10.0, 9.0, 9.5, 16.0], 2: [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0], 3: [0.0] * 8}
    series = spark.createDataFrame(list(histories.items()), "k int, y array<double>")
    fit = {r.k: r for r in forecast.fit_smoothing_parameters(series, ["k"]).collect()}
    grid = [k / 10 for k in range(1, 10)]
    for k in (1, 2):
        own = squared_error(histories[k], fit[k].alpha_level, fit[k].beta_season, fit[k].gamma_trend)
        assert fit[k].sse == pytest.approx(own)
        assert own <= min(squared_error(histories[k], a, b, c) for a in grid for b in grid for c in grid) * (1 + 1e-9)
    assert fit[3].alpha_level is fit[3].sse is fit[3].next_forecast is None


def test_single_pass_report_equals_its_parts(spark, sf_small):
    from collections import Counter
    from revline.plans import reports, stores
    for q, keys in [(reports.quarter_summary(spark, sf_small), []),
                    (stores.store_quarter_summary(spark, sf_small), ["store_id"])]:
        cols = [*keys, "period", "net_value", "is_tsc", "is_peak", "basis", "portfolio"]
        scen = forecast.scenario_forecast(forecast.forecast_inputs(q, keys), keys)
        scen = scen.withColumn("net_value", forecast.to_cents(F.col("net_value")))
        parts = q.select(*cols).unionByName(quarterly.baseline_cumulative(q, keys).select(*cols)) \
            .unionByName(scen.select(*cols))
        got = forecast.forecast_report(q, keys)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, parts.collect()))


def test_store_reports_written_twice_stay_the_same(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [rows_of(t) for t in stores.write_store_reports(month_report(spark, odd), root)]
    assert [rows_of(t) for t in stores.write_store_reports(month_report(spark, odd), root)] == first
    assert first[0] == rows_of(stores.quarter_rows(spark, odd)) and not first[0] - first[1]
