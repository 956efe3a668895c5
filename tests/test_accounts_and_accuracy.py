"""Account overview and forecast accuracy agree with the queries they build on."""

import pytest

from revline.plans import accounts, stores


def test_accuracy_repeats_the_scenario_forecasts(spark, sf_small):
    scenarios = {(r.store_id, r.basis): r.net_value for r in stores.scenario_forecast(spark, sf_small).collect()}
    fitted = {r.store_id: r for r in stores.fit_smoothing_parameters(spark, sf_small).collect()}
    rows = stores.store_forecast_accuracy(spark, sf_small).collect()
    assert {r.store_id for r in rows} == {k for k, _ in scenarios} and len(rows) == len(fitted)
    for r in rows:
        for name in ("min", "median", "max"):
            assert r[f"forecast_{name}"] == pytest.approx(scenarios[r.store_id, f"Forecast {name.title()}"])
        assert r.alpha == fitted[r.store_id].alpha_level
        assert (r.forecast_fitted is None) == (r.alpha is None)
