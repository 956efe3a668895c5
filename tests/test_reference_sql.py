"""Every query that has reference SQL returns exactly what the SQL returns,
on the smallest tables and on the small copy with nulls and repeated keys."""

import pytest

from compare import diff, duck, rows_of, sql_rows
from revline.plans import reference_sql, reports, stores, topics, transactions

QUERIES = {
    "upsert_transactions": transactions.upsert_transactions,
    "project_transactions": transactions.project_transactions,
    "clean_transactions": transactions.clean_transactions,
    "type_transactions": transactions.type_transactions,
    "monthly_baseline": reports.monthly_baseline,
    "monthly_peak": reports.monthly_peak,
    "monthly_tsc": reports.monthly_tsc,
    "month_summary": reports.month_summary,
    "quarter_summary": reports.quarter_summary,
    "store_quarter_summary": stores.store_quarter_summary,
    "quarterly_baseline": stores.quarterly_baseline,
    "quarterly_peak": stores.quarterly_peak,
    "quarterly_tsc": stores.quarterly_tsc,
    "portfolio_quarter_end": stores.portfolio_quarter_end,
    "select_series": stores.select_series,
    "baseline_cumulative": stores.baseline_cumulative,
    "dense_series": stores.dense_series,
    "attach_tsc_offset": stores.attach_tsc_offset,
    "series_level_trend": stores.series_level_trend,
    "quarter_periods": stores.quarter_periods,
    "topic_fanout_persist": topics.topic_fanout_persist,
    "sink_dead_letters": topics.sink_dead_letters,
    "upsert_crm_accounts": topics.upsert_crm_accounts,
    "upsert_leads": topics.upsert_leads,
    "normalize_amounts": transactions.normalize_amounts,
    "blank_placeholders": transactions.blank_placeholders,
    "harmonize_countries": transactions.harmonize_countries,
    "fill_missing_text": transactions.fill_missing_text,
    "filter_nonzero": reports.filter_nonzero,
    "month_periods": reports.month_periods,
    "classify_revenue": reports.classify_revenue,
    "filter_portfolio": reports.filter_portfolio,
    "portfolio_cumulative": reports.portfolio_cumulative,
    "baseline_floor": reports.baseline_floor,
    "month_summary_by_market_unit": reports.month_summary_by_market_unit,
    "seasonal_indices": stores.seasonal_indices,
}
SQL = {**reference_sql.TRANSACTION_SQL, **reference_sql.STORE_SQL, **reference_sql.TOPIC_SQL,
       **reference_sql.STEP_SQL}


def test_every_statement_has_a_query():
    assert set(SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    df = QUERIES[name](spark, path)
    got = rows_of(df)
    expected = sql_rows(duck(path), SQL[name], df.columns)
    assert got == expected, diff(got, expected)


def test_reject_summary_counts_every_rejected_row(spark, odd):
    from revline.operators import segmentation as seg
    from revline.operators import typed
    got = {(r.job, r.reason): r.n_rows for r in transactions.reject_summary(spark, odd).collect()}
    clean = transactions.clean_transactions(spark, odd)
    t = typed.type_transactions(clean)
    assert sum(v for (j, _), v in got.items() if j == "month_summary") == t.where("reject_reason IS NOT NULL").count()
    rows = seg.segmentation_rows(clean)
    for reason in ("account_id", "net_value", "txn_count"):
        assert got.get(("segmentation", reason), 0) == rows.where(f"reject_reason = '{reason}'").count()
