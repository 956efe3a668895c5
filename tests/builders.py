"""Small hand-built inputs. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revline.schema import BUSINESS_FIELDS
from revline.plans.transactions import cleaned

FEED_SCHEMA = ", ".join(["pk string", "kafka_partition int", "kafka_offset bigint", "arrived_at timestamp_ntz"]
                        + [f"{c} string" for c in BUSINESS_FIELDS])

DEFAULTS = {
    "sales_date": "15.03.2018", "account_id": "2000001", "sap_relation": "Student",
    "industry": "Service Industries", "number_of_employees": "<50", "net_value_calculated": "1.000,00",
    "number_of_transactions": "1", "tsc": "False", "net_value_ge_9000": "False", "net_value_eq_0": "False",
    "portfolio_category": "Analytics", "country": "Germany", "market_unit": "DACH", "region": "EMEA",
}


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Deliveries: each dict overrides the defaults; offsets follow list order."""
    out = []
    base = dt.datetime(2019, 1, 1)
    for i, r in enumerate(rows):
        full = {c: DEFAULTS.get(c) for c in BUSINESS_FIELDS}
        full.update({"pk": f"pk-{i}", "kafka_partition": 0, "kafka_offset": i,
                     "arrived_at": base + dt.timedelta(hours=i)})
        full.update(r)
        out.append(tuple(full[c] for c in ["pk", "kafka_partition", "kafka_offset", "arrived_at", *BUSINESS_FIELDS]))
    return spark.createDataFrame(out, FEED_SCHEMA)


def clean_feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return cleaned(feed(spark, rows))
