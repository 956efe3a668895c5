"""Business rules on hand-built rows: cleaning, typing, segmentation,
monthly and quarterly reports. Values are made up for the tests."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import clean_feed, feed
from revline.functions import parsing
from revline.operators import cleaning, monthly, quarterly, segmentation, settle, typed
from revline.schema import BUSINESS_FIELDS


def one_col(df, col):
    return [r[col] for r in df.collect()]


def test_amount_text_rule_is_not_idempotent(spark):
    df = spark.createDataFrame([("1.234,56",), ("-3,5",), ("12.5",), (" 1.234,56 ",), ("##",), (None,)], "v string")
    out = one_col(df.select(cleaning.text.german_amount_to_dot(F.col("v")).alias("v")), "v")
    assert out == ["1234.56", "-3.5", "125", " 1234.56 ", "##", None]


def test_placeholders_countries_and_nulls(spark):
    rows = [{"business": "##", "region": "###", "store": None, "market_unit": "Brasil", "country": "brasil",
             "industry": " ##"}]
    c = clean_feed(spark, rows).first()
    assert (c.business, c.region, c.store) == ("", "###", "")
    assert (c.market_unit, c.country, c.industry) == ("Brazil", "brasil", " ##")
    assert all(c[f] is not None for f in BUSINESS_FIELDS)


def test_cleaning_has_no_shuffle_beyond_the_upsert(spark):
    df = cleaning.clean_fields(feed(spark, [{}]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_upsert_keeps_newest_and_ignores_replays(spark):
    rows = [{"pk": "a", "net_value_calculated": "1,00"}, {"pk": "a", "net_value_calculated": "2,00"},
            {"pk": "b"}]
    f = feed(spark, rows)
    once = settle.settle_transactions(f)
    twice = settle.settle_transactions(once.unionByName(f))
    got = {r.pk: r.net_value_calculated for r in twice.collect()}
    assert got == {"a": "2,00", "b": "1.000,00"}


def test_typing_rejects_with_reasons(spark):
    rows = [{"net_value_calculated": ""}, {"sales_date": "31.02.2018"}, {"sales_date": "2019-05-03"},
            {"sales_date": "5.3.2019", "number_of_transactions": "1.0", "tsc": "true"},
            {"net_value_calculated": " 12,5 "}]
    t = {r.pk: r for r in typed.type_transactions(clean_feed(spark, rows)).collect()}
    assert t["pk-0"].reject_reason == "net_value"
    assert t["pk-1"].reject_reason == "sales_date" and t["pk-2"].reject_reason == "sales_date"
    assert str(t["pk-3"].sales_date) == "2019-03-05" and t["pk-3"].txn_count is None and t["pk-3"].is_tsc is None
    assert t["pk-4"].net_value == D("12.50")


def test_account_filter_and_keys(spark):
    ids = ["A1", "D1", "0", "007", "7", "000", "a1", "7.6", " 7"]
    c = clean_feed(spark, [{"account_id": i} for i in ids])
    kept = {r.account_id: r.kept for r in segmentation.filter_accounts(c).collect()}
    assert [i for i in ids if not kept[i]] == ["A1", "D1", "0"]
    keys = {r.account_id: r.account_key for r in segmentation.canonical_accounts(c).collect()}
    assert keys["007"] == keys["7"] == D(7) and keys["000"] == D(0)
    assert keys["a1"] is None and keys["7.6"] is None and keys[" 7"] is None


def test_frequency_bands(spark):
    df = spark.createDataFrame([(D(i), t) for i, t in enumerate([9, 10, 19, 20, 29, 30, -3])],
                               "account_key decimal(38,0), txn_total bigint")
    got = one_col(segmentation.frequency_weights(df).orderBy("account_key"), "frequency_weight")
    assert got == [D("1.0"), D("1.3"), D("1.3"), D("1.6"), D("1.6"), D("1.9"), D("1.0")]


def _rating(spark, amount, **kw):
    c = clean_feed(spark, [{"net_value_calculated": amount, **kw}])
    return segmentation.customer_segmentation(segmentation.valid_segmentation_rows(c)).first()


def test_rating_cuts(spark):
    got = [(_rating(spark, a).score, _rating(spark, a).rating) for a in ["1.499,99", "1.500,00", "4.749,99", "4.750,00"]]
    assert [r for _, r in got] == ["C", "B", "B", "A"]
    assert got[1][0] == D("15000.0000")


def test_unknown_industry_or_relation_scores_zero(spark):
    assert _rating(spark, "99.999,00", industry="Life Sciences").rating == "C"
    assert _rating(spark, "99.999,00", sap_relation="customer").score == D("0.0000")


def test_first_row_weights_and_last_row_attributes(spark):
    rows = [{"industry": "Service Industries", "net_value_calculated": "1.000,00", "number_of_transactions": "4"},
            {"industry": "Public Services", "net_value_calculated": "500,00", "number_of_transactions": "6",
             "account_id": "0002000001"}]
    c = clean_feed(spark, rows)
    r = segmentation.customer_segmentation(segmentation.valid_segmentation_rows(c)).first()
    assert (r.score, r.rating, r.industry, r.last_txn_count, r.txn_total) == (
        D("19500.0000"), "B", "Public Services", 6, 10)
    assert r.account_id == "0002000001" and r.n_customers == 1


def _monthly(spark, rows):
    return monthly.monthly_rows(typed.type_transactions(clean_feed(spark, rows)))


def test_both_flags_count_in_peak_and_tsc_and_unreadable_in_none(spark):
    rows = [{"tsc": "True", "net_value_ge_9000": "True"}, {"tsc": "", "net_value_ge_9000": ""}]
    got = sorted(one_col(monthly.classify_revenue(_monthly(spark, rows)), "basis"))
    assert got == ["PEAK", "TSC"]


def test_floor_is_strict(spark):
    rows = [{"sales_date": "01.01.2018", "net_value_calculated": "400.000,00"},
            {"sales_date": "01.02.2018", "net_value_calculated": "400.000,01"}]
    rep = monthly.month_summary(_monthly(spark, rows))
    assert [str(r.period) for r in rep.where("basis = 'Basic Forecast'").collect()] == ["2018-02-01"]


def test_running_total_carries_across_years(spark):
    rows = [{"sales_date": f"01.01.{y}", "portfolio_category": "Database", "net_value_calculated": "10,00"}
            for y in (2018, 2019, 2020)]
    cum = monthly.portfolio_cumulative(_monthly(spark, rows)).orderBy("period")
    assert one_col(cum, "net_value") == [D("10.00"), D("20.00"), D("30.00")]


def _report(spark, rows):
    return spark.createDataFrame(rows, "period date, net_value decimal(18,2), is_tsc boolean, is_peak boolean, "
                                       "basis string, portfolio string")


def test_quarter_labels_and_quarter_end_sampling(spark):
    import datetime as dt
    rows = [(dt.date(2018, 4, 1), D("5.00"), False, True, "PEAK", ""),
            (dt.date(2018, 1, 1), D("1.00"), False, False, "", "Database"),
            (dt.date(2018, 2, 1), D("2.00"), False, False, "", "Database")]
    q = quarterly.quarter_summary(_report(spark, rows))
    peak = q.where("basis = 'PEAK Quartal'").first()
    assert str(peak.period) == "2018-04-01" and peak.net_value == D("5.00")
    assert q.where("portfolio = 'Database Quartal'").count() == 0


def test_only_one_whole_json_object_is_a_record(spark):
    from revline.operators.topics import parsed_fields
    good = ['{"postgres_pk":"1"}', '\t{"postgres_pk": 1}\n', ' {"postgres_pk":"1","a":"}]"} ', '{}']
    bad = ['{"postgres_pk":"1"} x}', '{"postgres_pk":"1"}{"a":1}', '{"a":1},{"b":2}', "{'postgres_pk':'1'}", "[1]", "", None, '{"a":1', "7"]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, good boolean")
    assert rows.where(parsed_fields(F.col("t")).isNotNull() != F.col("good")).collect() == []


def test_line_ends_are_no_digits(spark):
    row = spark.createDataFrame([("7\n",)], "t string").select(
        parsing.account_key(F.col("t")), parsing.whole_count(F.col("t")), parsing.sales_date(F.lit("1.2.2019\n"))).first()
    assert tuple(row) == (None, None, None)
