"""Drop-folder files, CSV fields, report text and wrapped CSV, on small
files the tests write. File contents are made up for the tests."""

import os
import re
import tempfile
import time
from datetime import datetime

from pyspark.sql import functions as F
from revline.operators.report_text import format_report, plain_double_text
from revline.sources import report_files

HEADER = "Day;SalesDate;AccountId;NetValueCalculated"


def _write(root, name, lines, mtime=None):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    if mtime:
        os.utime(path, (mtime, mtime))


def _folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "inbox/transaction_data_a.csv", [HEADER, "01.01.2019;01.01.2019;7;1,00", "bad;line"], 1_546_300_800)
    rev = ";".join(reversed(HEADER.split(";"))) + ";Currency"
    _write(root, "inbox/transaction_data_b.csv", [rev, '2,00;"";;02.01.2019;EUR'], 1_546_387_200)
    _write(root, "inbox/transaction_data_empty.csv", [HEADER], 1_546_473_600)
    _write(root, "inbox/Transaction_Data_c.csv", [HEADER, "x;x;x;x"])
    _write(root, "inbox/test_1.csv", ["first_name;last_name", "a;b"])
    _write(root, "inbox/finished/transaction_data_old.csv", [HEADER, "x;x;x;x"])
    return root


def test_report_from_files_takes_the_last_row_of_a_key(spark):
    from revline.plans.dropped_files import report_from_dropped_files
    root, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    header = "SalesOrderNo;SalesDate;NetValueCalculated;TSC;NetValue >=9000;AccountId"
    _write(root, "inbox/transaction_data_b.csv", [header, "1;05.02.2019;500.000,00;False;False;7", ";05.02.2019;9,00;False;False;7"], 1_550_000_000)
    _write(root, "inbox/transaction_data_a.csv", [header, "1;05.02.2019;700.000,00;False;False;7", "2;06.02.2019;1,50;False;False;7"], 1_560_000_000)
    for _ in range(2):
        report = report_from_dropped_files(spark, root, work).where("basis = 'Basic Forecast'").collect()
        assert [(str(r.period), str(r.net_value)) for r in report] == [("2019-02-01", "700001.50")]
    assert spark.read.parquet(os.path.join(work, "without_key")).count() == 1


def test_double_text_has_no_exponent(spark):
    vals = [1930329.36491979, 19303293.649197903, 1e21, -1.5e-5, 300000.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = [r.t for r in df.select(plain_double_text(F.col("x")).alias("t")).collect()]
    assert out == ["1930329.36491979", "19303293.649197903", "1000000000000000000000.0", "-0.000015", "300000.0"]
    assert [float(t) for t in out] == vals


def test_wrapped_csv_round_trip(spark):
    import datetime as dt
    from decimal import Decimal as D
    rep = spark.createDataFrame(
        [(dt.date(2019, 3, 1), D("-12.50"), True, False, "TSC Quartal", "", None),
         (dt.date(2020, 1, 1), D("1.00"), False, False, "Forecast Median", "", 1930329.36491979),
         (dt.date(2019, 1, 1), None, None, None, "", "Database", None)],
        "period date, net_value decimal(18,2), is_tsc boolean, is_peak boolean, basis string, portfolio string, "
        "exact_value double")
    rendered = format_report(rep)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    report_files.write_wrapped_report(rendered, path)
    raw = "".join(open(os.path.join(path, f), encoding="utf-8", newline="").read()
                  for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert raw.startswith(report_files.HEADER + "\r\n") and '"201903,-12.50,True,False,TSC Quartal,"""""' in raw
    back = report_files.read_wrapped_report(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rendered.collect()))
    assert ("202001", "1930329.36491979", "False", "False", "Forecast Median", "") in [tuple(r) for r in back.collect()]


def test_report_rows_append_to_a_database_table(spark):
    # Embedded in-memory Derby inside this JVM: no server is started.
    from revline.sources.tables import jdbc_scan
    url = "jdbc:derby:memory:reports;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(i, f"2019{i:02d}", "1.00") for i in range(1, 13)],
                                 "id int, sales_date string, net_value_calculated string")
    opts = {**props, "createTableColumnTypes": "sales_date VARCHAR(6), net_value_calculated VARCHAR(32)"}
    report_files.jdbc_append(rows, url, "MONTH_REPORT", batch_size=5, properties=opts)
    report_files.jdbc_append(rows, url, "MONTH_REPORT", batch_size=5, properties=opts)
    back = jdbc_scan(spark, url, "MONTH_REPORT", ["ID", "SALES_DATE"], "SALES_DATE >= '201907'",
                     partition_column="ID", bounds=(1, 12), partitions=3, properties=props)
    assert back.count() == 12 and back.rdd.getNumPartitions() == 3
