"""Laws the reports obey on the odd tables (nulls, repeated rows, repeated keys)."""

from collections import Counter

from pyspark.sql import functions as F

from revline.operators import monthly, quarterly, segmentation, typed
from revline.plans import reports, stores
from revline.plans.transactions import cleaned
from revline.sources.tables import transaction_feed


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_results_survive_repartitioning(spark, odd):
    feed = transaction_feed(spark, odd)
    shuffled = feed.repartition(13, "kafka_offset")
    for build in (lambda f: segmentation.customer_segmentation(segmentation.valid_segmentation_rows(cleaned(f))),
                  lambda f: monthly.month_summary(monthly.monthly_rows(typed.type_transactions(cleaned(f))))):
        assert bag(build(feed)) == bag(build(shuffled))


def test_settled_rows_one_per_pk(spark, odd):
    feed = transaction_feed(spark, odd)
    assert cleaned(feed).count() == feed.select("pk").distinct().count()


def test_quarters_are_the_sum_of_their_months(spark, odd):
    q = stores.store_quarter_summary(spark, odd)
    months = (q.where(F.col("basis").isin("Basic Forecast", "PEAK", "TSC") & (F.col("portfolio") == ""))
              .groupBy("store_id", "basis", F.trunc("period", "quarter").alias("q"))
              .agg(F.sum("net_value").cast("decimal(18,2)").alias("v")))
    quarters = (q.where(F.col("basis").endswith(" Quartal"))
                .select("store_id", F.regexp_replace("basis", " Quartal$", "").alias("basis"),
                        F.trunc("period", "quarter").alias("q"), F.col("net_value").alias("v")))
    assert bag(months) == bag(quarters)


def test_last_running_total_is_the_total(spark, odd):
    rows = monthly.monthly_rows(typed.type_transactions(cleaned(transaction_feed(spark, odd))))
    cum = monthly.portfolio_cumulative(rows).orderBy(F.col("period").desc()).first().net_value
    total = rows.where("portfolio = 'Database'").agg(F.sum("net_value")).first()[0]
    assert cum == total
    q = stores.store_quarter_summary(spark, odd)
    running = quarterly.baseline_cumulative(q, ["store_id"])
    last = running.groupBy("store_id").agg(F.max_by("net_value", "period").alias("v"))
    base = q.where("basis = 'Basic Forecast' AND portfolio = ''").groupBy("store_id").agg(
        F.sum("net_value").cast("decimal(18,2)").alias("v"))
    assert bag(last) == bag(base)


def test_per_unit_months_add_up_to_the_business(spark, odd):
    by_unit = reports.month_summary_by_market_unit(spark, odd).where("portfolio = ''")
    summed = by_unit.groupBy("basis", "period").agg(F.sum("net_value").cast("decimal(18,2)").alias("v"))
    whole = reports.monthly_baseline(spark, odd).unionByName(reports.monthly_peak(spark, odd)) \
        .unionByName(reports.monthly_tsc(spark, odd)).select("basis", "period", F.col("net_value").alias("v"))
    assert bag(summed) == bag(whole)
