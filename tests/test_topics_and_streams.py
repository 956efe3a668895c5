"""Topic records and streaming upserts on small made-up inputs: each stream
is stopped and restarted, and must end equal to its batch twin."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from builders import feed
from revline.operators import  topics
from revline.plans.transactions import cleaned
from revline.streaming.topics import TopicUpsertJob

RECORDS = "topic string, kafka_offset bigint, published_at timestamp_ntz, record_key string, record_value string"


def _records(spark):
    # Topic records made up for the tests, including a truncated and a null value.
    t = dt.datetime(2019, 1, 1)
    rows = [
        ("crm_account_persist", 0, t, "1", '{"postgres_pk": "1", "account_name": "Kunde 1"}'),
        ("crm_account_persist", 1, t + dt.timedelta(days=1), "1",
         '{"postgres_pk": "1", "account_name": "Kunde 1b", "key_account_manager": "KAM-1"}'),
        ("crm_account_persist", 2, t + dt.timedelta(days=2), "1", '{"postgres_pk": "1", "account_name": "tru'),
        ("crm_account_persist", 3, t, None, '{"account_name": "no key"}'),
        ("crm_account_persist", 3, t, None, '{"account_name": "no key"}'),
        ("lead_persist", 0, t, "L1", '{"postgres_pk": "L1", "score": 48, "stage": "MQL"}'),
        ("lead_persist", 1, t, "L2", None),
        ("persist_audit", 0, t, None, '{"postgres_pk": "x"}'),
        ("crm_account_persisted", 0, t, None, '{"postgres_pk": "x"}'),
    ]
    return spark.createDataFrame(rows, RECORDS)


def test_fanout_dead_letters_and_upserts(spark):
    recs = _records(spark)
    kept = topics.persist_records(recs)
    assert sorted({r.topic for r in kept.collect()}) == ["crm_account_persist", "lead_persist"]
    assert kept.count() == 6
    dead = {(r.topic, r.kafka_offset): r.reason for r in topics.dead_letters(kept).collect()}
    assert dead == {("crm_account_persist", 2): "bad_json", ("crm_account_persist", 3): "missing_key",
                    ("lead_persist", 1): "bad_json"}
    acc = topics.crm_accounts(recs).first()
    assert (acc.postgres_pk, acc.account_name, acc.key_account_manager) == ("1", "Kunde 1b", "KAM-1")
    lead = topics.leads(recs).first()
    assert (lead.postgres_pk, lead.score, lead.campaign_code) == ("L1", 48, None)


def _run_twice(spark, df, job, order_col):
    """Feed ``df`` to ``job`` as two file drops with a restart in between."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cut = df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    for i, part in enumerate([df.where(F.col(order_col) <= cut), df.where(F.col(order_col) > cut)]):
        part.write.mode("overwrite").parquet(os.path.join(src, f"drop{i}"))
        for name in os.listdir(os.path.join(src, f"drop{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, f"drop{i}", name), os.path.join(src, f"{i}-{name}"))
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "2").parquet(src)
        job.start(stream, available_now=True).awaitTermination()


def _story(spark):
    """Made-up deliveries: corrections, exact redeliveries, late rows and an
    account that becomes invalid."""
    rows = [{"pk": "p1", "account_id": "1000042", "net_value_calculated": "100,00"},
            {"pk": "p2", "account_id": "0001000042", "net_value_calculated": "50,00", "sales_date": "01.02.2018"},
            {"pk": "p3", "account_id": "2000001", "tsc": "True"},
            {"pk": "p1", "account_id": "1000042", "net_value_calculated": "120,00", "industry": "Public Services"},
            {"pk": "p4", "account_id": "2000002", "sales_date": "10.01.2018", "net_value_ge_9000": "True"},
            {"pk": "p4", "account_id": "2000002", "net_value_calculated": "n/a"},
            {"pk": "p5", "account_id": "2000003", "sales_date": "15.12.2019", "portfolio_category": "Database"}]
    f = feed(spark, rows)
    return f.unionByName(f.where("pk = 'p3'"))


def test_topic_stream_equals_batch(spark):
    recs = _records(spark)
    job = TopicUpsertJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    _run_twice(spark, recs, job, "published_at")
    assert Counter(map(tuple, job.accounts().collect())) == Counter(map(tuple, topics.crm_accounts(recs).collect()))
    assert Counter(map(tuple, job.leads().collect())) == Counter(map(tuple, topics.leads(recs).collect()))
    assert Counter(map(tuple, job.dead_letters().collect())) == Counter(
        map(tuple, topics.dead_letters(topics.persist_records(recs)).collect()))


def test_only_whole_json_objects_are_records(spark):
    # The records are made up for the test.
    good = {'{"k":1.10,"n":-1e3,"t":"a \\" 12","u":null}': {"k": "1.10", "n": "-1e3", "t": 'a " 12', "u": None},
            ' {"k":true} ': {"k": "true"}, "{}": {}, '{"k":12345678901234567890.123456789012345}': {"k": "12345678901234567890.123456789012345"},
            '{"k":"' + "x1" * 20000 + '"}': {"k": "x1" * 20000}, '{"k":{"a":[1]},"n":2}': {"k": '{"a":[1]}', "n": "2"}}
    bad = ['{"k":"1"}] junk', '{"k":1}{"k":2}', '{"k":1},{"k":2}', '{"k":NaN}', '{"k":01}', '{"k":1,}', '{"k":1}}', "{'k':1}", "[]",
           "null", "tru", "", None, '{"k":1 2}']
    rows = spark.createDataFrame([(v,) for v in [*good, *bad]], "v string")
    found = {r.v: r.f for r in rows.select("v", topics.parsed_fields(rows.v).alias("f")).collect()}
    assert found == good | dict.fromkeys(bad)


def test_one_table_per_persist_topic(spark):
    from revline.sources.topic_tables import read_topic_table, write_persist_tables
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "topics")
    write_persist_tables(_records(spark), root)
    assert sorted(n for n in os.listdir(root) if n.startswith("topic=")) == ["topic=crm_account_persist", "topic=lead_persist"]
    assert read_topic_table(spark, root, "lead_persist").count() == 2


def test_topic_tables_gain_columns(spark):
    # The records are made up for the test.
    from revline.sources.topic_tables import persist_table_cells, persist_tables, upsert_persist_tables
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")

    def records(*values):
        rows = [(topic, offset, dt.datetime(2019, 1, 1), value) for topic, offset, value in values]
        return spark.createDataFrame(rows, "topic string, kafka_offset long, published_at timestamp_ntz, record_value string")

    first = records(("a_persist", 1, '{"postgres_pk": 1, "name": "x", "gone": 1.50}'), ("a_persist", 2, '{"postgres_pk": 1, "name": "y"}'),
                    ("a_persist", 3, "{"), ("b/persist", 1, '{"postgres_pk": "k"}'), ("other", 1, '{"postgres_pk": 9}'))
    upsert_persist_tables(first, root)
    cells = lambda: {tuple(r) for r in persist_table_cells(spark, root).collect()}
    assert cells() == {("a_persist", "1", "name", "y"), ("a_persist", "1", "gone", None)}
    upsert_persist_tables(records(("a_persist", 4, '{"postgres_pk": 2, "Name": "z", "a.b": null, "_kafka_offset": 7}')), root)
    expected = {("a_persist", k, f, v) for k, f, v in [
        ("1", "name", "y"), ("1", "gone", None), ("1", "Name", None), ("1", "a.b", None), ("1", "_kafka_offset", None),
        ("2", "name", None), ("2", "gone", None), ("2", "Name", "z"), ("2", "a.b", None), ("2", "_kafka_offset", "7")]}
    assert cells() == expected
    upsert_persist_tables(first, root)
    assert cells() == expected and set(persist_tables(spark, root)) == {"a_persist", "b/persist"}
