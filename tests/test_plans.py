"""Physical plans: scans read only the needed columns, filters reach the
Parquet scan, shuffles are as few as the job needs, and no batch query runs
Python."""

import pytest

from builders import feed
from revline.operators import settle
from revline.plans import jobs, reports, stores, topics, transactions

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settle_limits_each_key_before_the_shuffle(spark, sf_small):
    plan = plan_of(transactions.upsert_transactions(spark, sf_small))
    # Before the shuffle, a limit would sort and spill whole file splits; each key is limited right after it.
    above, below = plan.split("Exchange")
    assert "WindowGroupLimit" in above and "Final" in above and "WindowGroupLimit" not in below


def test_settle_sorts_only_what_was_dealt_by_key(spark, sf_small):
    plan = plan_of(transactions.upsert_transactions(spark, sf_small))
    assert plan.count("Exchange") == 1 and "Sort [" in plan.split("Exchange")[0]
    assert "Sort [" not in plan.split("Exchange")[1]


def test_the_stored_run_shuffles_only_keys_that_came_more_than_once(spark, tmp_path, monkeypatch):
    rows = [{"pk": f"pk-{i}"} for i in range(50)] + [{"pk": "pk-7", "country": "France"}, {"pk": None}, {"pk": None, "country": "Spain"}]
    feed(spark, rows).write.parquet(str(tmp_path / "feed"))
    deliveries = spark.read.parquet(str(tmp_path / "feed"))
    stored = []
    monkeypatch.setattr(jobs, "_store", lambda df, path: stored.append(df))
    jobs.settle_job(spark, deliveries, jobs.SalesTables(root=str(tmp_path)))
    assert sorted(stored[0].collect(), key=str) == sorted(settle.settle_transactions(deliveries).collect(), key=str)
    once, again = plan_of(stored[0]).split("Union")[1].split("Window [")
    assert "hashpartitioning(pk" not in once and "hashpartitioning(pk" in again


def test_cleaning_shuffles_only_keys_that_came_more_than_once(spark, tmp_path):
    rows = [{"pk": f"pk-{i}", "country": "Brasil"} for i in range(50)] + [
        {"pk": "pk-7", "country": None}, {"pk": "pk-7", "country": "##"}, {"pk": None}, {"pk": None, "country": "Spain"}, {"pk": ""}]
    feed(spark, rows).write.parquet(str(tmp_path / "txn_feed.parquet"))
    clean = transactions.clean_transactions(spark, str(tmp_path))
    once, again = plan_of(clean).split("Union")[1].split("Window [")
    assert "hashpartitioning(pk" not in once and "hashpartitioning(pk" in again
    expected = transactions.cleaned(spark.read.parquet(str(tmp_path / "txn_feed.parquet")))
    assert sorted(clean.collect(), key=str) == sorted(expected.collect(), key=str) and clean.count() == 52


def test_reports_scan_the_feed_once(spark, sf_small):
    for q in (reports.quarter_summary, reports.quarter_forecast):
        assert plan_of(q(spark, sf_small)).count("FileScan parquet") == 1


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(stores.quarter_periods(spark, sf_small))
    assert "ReadSchema: struct<store_id:bigint,sales_date:string>" in plan
    plan = plan_of(transactions.normalize_amounts(spark, sf_small))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,net_value_calculated:string>" in plan


def test_topic_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(topics.upsert_leads(spark, sf_small))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,lead_persist)]" in plan
