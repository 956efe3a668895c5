"""Reference SQL (DuckDB dialect) for the transaction queries, over views
named like the input tables. Tests compare each query with its statement."""

from __future__ import annotations

from revline.schema import BUSINESS_FIELDS, CLEANING_ORDER
from revline.settings import COUNTRY_RENAMES


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _clean_expr(c: str) -> str:
    x = c
    if c == "net_value_calculated":
        x = f"replace(replace({x}, '.', ''), ',', '.')"
    x = f"CASE WHEN {x} = '##' THEN '' ELSE {x} END"
    cases = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in COUNTRY_RENAMES.items())
    x = f"CASE {x} {cases} ELSE {x} END"
    return f"coalesce({x}, '') AS {c}"


SETTLED_CTE = """settled AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY pk
      ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC) AS rn_
    FROM txn_feed) WHERE rn_ = 1)"""

CLEAN_CTE = SETTLED_CTE + """,
clean AS (SELECT pk, kafka_partition, kafka_offset, arrived_at, """ + ", ".join(
    _clean_expr(c) for c in BUSINESS_FIELDS) + " FROM settled)"

TYPED_CTE = CLEAN_CTE + r""",
typed0 AS (
  SELECT pk, kafka_partition, kafka_offset, arrived_at,
    CASE WHEN regexp_full_match(sales_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN CAST(try_strptime(sales_date, '%d.%m.%Y') AS DATE) END AS sales_date,
    account_id,
    CASE WHEN regexp_full_match(trim(net_value_calculated), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(net_value_calculated) AS DECIMAL(18,2)) END AS net_value,
    CASE WHEN regexp_full_match(number_of_transactions, '[+-]?[0-9]+')
         THEN TRY_CAST(number_of_transactions AS INTEGER) END AS txn_count,
    CASE WHEN tsc = 'True' THEN true WHEN tsc = 'False' THEN false END AS is_tsc,
    CASE WHEN net_value_ge_9000 = 'True' THEN true WHEN net_value_ge_9000 = 'False' THEN false END AS is_peak,
    portfolio_category AS portfolio, market_unit, region
  FROM clean),
typed AS (
  SELECT *, CASE WHEN sales_date IS NULL THEN 'sales_date' WHEN net_value IS NULL THEN 'net_value' END
    AS reject_reason FROM typed0)"""

UPSERT_TRANSACTIONS_SQL = "WITH " + SETTLED_CTE + " SELECT * FROM settled"

PROJECT_TRANSACTIONS_SQL = ("SELECT pk, kafka_partition, kafka_offset, arrived_at, "
                            + ", ".join(CLEANING_ORDER) + " FROM txn_feed")

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

TYPE_TRANSACTIONS_SQL = "WITH " + TYPED_CTE + " SELECT * FROM typed"

MONTHLY_CTE = TYPED_CTE + """,
monthly AS (
  SELECT *, CAST(date_trunc('month', sales_date) AS DATE) AS period FROM typed
  WHERE reject_reason IS NULL AND net_value <> 0),
tagged AS (
  SELECT *, 'Basic Forecast' AS basis, '' AS portfolio_label FROM monthly WHERE NOT is_tsc AND NOT is_peak
  UNION ALL SELECT *, 'PEAK', '' FROM monthly WHERE is_peak
  UNION ALL SELECT *, 'TSC', '' FROM monthly WHERE is_tsc
  UNION ALL SELECT *, '', portfolio FROM monthly WHERE portfolio = 'Database'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY basis, portfolio_label, period
    ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC) AS rn_ FROM tagged),
totals AS (
  SELECT period, sum(net_value) AS net_value,
    max(CASE WHEN rn_ = 1 THEN is_tsc END) AS is_tsc, max(CASE WHEN rn_ = 1 THEN is_peak END) AS is_peak,
    basis, portfolio_label AS portfolio
  FROM ranked GROUP BY period, basis, portfolio_label),
series AS (SELECT * FROM totals)"""


def _monthly_class_sql(basis: str) -> str:
    return ("WITH " + MONTHLY_CTE + " SELECT period, CAST(net_value AS DECIMAL(18,2)) AS net_value, is_tsc, "
            f"is_peak, basis, portfolio FROM series WHERE basis = {_q(basis)} AND portfolio = ''")


MONTHLY_BASELINE_SQL = _monthly_class_sql("Basic Forecast")
MONTHLY_PEAK_SQL = _monthly_class_sql("PEAK")
MONTHLY_TSC_SQL = _monthly_class_sql("TSC")

MONTH_SUMMARY_CTE = MONTHLY_CTE + """,
month_summary AS (
  SELECT period,
    CAST(CASE WHEN portfolio <> '' THEN sum(net_value) OVER (PARTITION BY basis, portfolio ORDER BY period
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE net_value END AS DECIMAL(18,2)) AS net_value,
    is_tsc, is_peak, basis, portfolio FROM series),
month_report AS (
  SELECT * FROM month_summary WHERE basis <> 'Basic Forecast' OR net_value > 400000.00)"""

MONTH_SUMMARY_SQL = "WITH " + MONTH_SUMMARY_CTE + " SELECT * FROM month_report"

QUARTER_SUMMARY_CTE = MONTH_SUMMARY_CTE + """,
q_ranked AS (
  SELECT *, CAST(date_trunc('quarter', period) AS DATE) AS q_,
    row_number() OVER (PARTITION BY basis, date_trunc('quarter', period) ORDER BY period DESC) AS rn_
  FROM month_report WHERE basis IN ('Basic Forecast', 'PEAK', 'TSC') AND portfolio = ''),
quarterly AS (
  SELECT max(period) AS period, CAST(sum(net_value) AS DECIMAL(18,2)) AS net_value,
    max(CASE WHEN rn_ = 1 THEN CAST(is_tsc AS INTEGER) END) = 1 AS is_tsc,
    max(CASE WHEN rn_ = 1 THEN CAST(is_peak AS INTEGER) END) = 1 AS is_peak,
    basis || ' Quartal' AS basis, '' AS portfolio
  FROM q_ranked GROUP BY basis, q_),
quarter_summary AS (
  SELECT * FROM month_report
  UNION ALL SELECT * FROM quarterly
  UNION ALL SELECT period, net_value, is_tsc, is_peak, basis, 'Database Quartal' FROM month_report
    WHERE basis = '' AND portfolio = 'Database' AND month(period) % 3 = 0)"""

QUARTER_SUMMARY_SQL = "WITH " + QUARTER_SUMMARY_CTE + " SELECT * FROM quarter_summary"

SEGMENTATION_ROWS_CTE = CLEAN_CTE + r""",
seg0 AS (
  SELECT pk, arrived_at, kafka_partition, kafka_offset, account_id,
    CASE WHEN regexp_full_match(account_id, '[0-9]+') THEN TRY_CAST(account_id AS DECIMAL(38,0)) END AS account_key,
    CASE WHEN regexp_full_match(trim(net_value_calculated), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(net_value_calculated) AS DECIMAL(18,2)) END AS net_value,
    CASE WHEN regexp_full_match(number_of_transactions, '[+-]?[0-9]+')
         THEN TRY_CAST(number_of_transactions AS INTEGER) END AS txn_count,
    sap_relation, number_of_employees, industry
  FROM clean
  WHERE NOT (starts_with(account_id, 'A') OR starts_with(account_id, 'D') OR account_id = '0')),
seg AS (SELECT * FROM seg0 WHERE account_key IS NOT NULL AND net_value IS NOT NULL AND txn_count IS NOT NULL)"""

_RELATION = ("CASE {c} WHEN 'Customer' THEN 1.4 WHEN 'Partner' THEN 1.4 WHEN 'Prospective Customer' THEN 1.4 "
             "WHEN 'Prospective Partner' THEN 1.4 WHEN 'Consultant' THEN 1.2 WHEN 'Press/Analyst' THEN 1.2 "
             "WHEN 'Investor/Shareholder' THEN 1.2 WHEN 'SAP Employee' THEN 1.0 WHEN 'Student' THEN 1.0 "
             "ELSE 0 END")
_SIZE = "CASE WHEN {c} = '>250' THEN 5 WHEN {c} = '<50' THEN 1 ELSE 3 END"
_INDUSTRY = ("CASE {c} WHEN 'Service Industries' THEN 10 WHEN 'Financial Services' THEN 7 "
             "WHEN 'Consumer Industries' THEN 4 WHEN 'Discrete Industries' THEN 4 WHEN 'Public Services' THEN 3 "
             "WHEN 'Energy and Natural Resources' THEN 2 ELSE 0 END")
_FREQ = "CASE WHEN {c} < 10 THEN 1.0 WHEN {c} < 20 THEN 1.3 WHEN {c} < 30 THEN 1.6 ELSE 1.9 END"

SEGMENTATION_CTE = SEGMENTATION_ROWS_CTE + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY account_key ORDER BY arrived_at, kafka_partition, kafka_offset) AS first_,
    row_number() OVER (PARTITION BY account_key ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC)
      AS last_ FROM seg),
accounts AS (
  SELECT account_key, CAST(sum(net_value) AS DECIMAL(18,2)) AS net_value, CAST(sum(txn_count) AS BIGINT) AS txn_total,
    count(*) AS n_rows,
    max(CASE WHEN first_ = 1 THEN sap_relation END) AS f_relation,
    max(CASE WHEN first_ = 1 THEN number_of_employees END) AS f_size,
    max(CASE WHEN first_ = 1 THEN industry END) AS f_industry,
    max(CASE WHEN last_ = 1 THEN account_id END) AS account_id,
    max(CASE WHEN last_ = 1 THEN sap_relation END) AS sap_relation,
    max(CASE WHEN last_ = 1 THEN number_of_employees END) AS number_of_employees,
    max(CASE WHEN last_ = 1 THEN industry END) AS industry,
    max(CASE WHEN last_ = 1 THEN txn_count END) AS last_txn_count
  FROM ordered GROUP BY account_key),
scored AS (
  SELECT *, CAST(CAST(""" + _INDUSTRY.format(c="f_industry") + " * " + _SIZE.format(c="f_size") + " AS DECIMAL(10,2)) * " \
    + _RELATION.format(c="f_relation") + " * " + _FREQ.format(c="txn_total") + """ * net_value AS DECIMAL(38,4)) AS score
  FROM accounts),
rated AS (
  SELECT *, CASE WHEN score < 15000 THEN 'C' WHEN score < 47500 THEN 'B' ELSE 'A' END AS rating FROM scored)"""

ACCOUNT_TOTALS_SQL = "WITH " + SEGMENTATION_CTE + " SELECT account_key, net_value, txn_total, n_rows FROM accounts"

CUSTOMER_SCORES_SQL = "WITH " + SEGMENTATION_CTE + " SELECT account_key, score FROM rated"

ABC_RATINGS_SQL = "WITH " + SEGMENTATION_CTE + " SELECT account_key, score, rating FROM rated"

CUSTOMER_SEGMENTATION_SQL = "WITH " + SEGMENTATION_CTE + """
SELECT account_key, account_id, rating, score, 1 AS n_customers, net_value, txn_total, last_txn_count,
  sap_relation, number_of_employees, industry FROM rated"""

FILTER_ACCOUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT account_id, count(*) AS n_rows,
  NOT (starts_with(account_id, 'A') OR starts_with(account_id, 'D') OR account_id = '0') AS kept
FROM clean GROUP BY account_id"""

TRANSACTION_SQL: dict[str, str] = {
    "upsert_transactions": UPSERT_TRANSACTIONS_SQL,
    "project_transactions": PROJECT_TRANSACTIONS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "type_transactions": TYPE_TRANSACTIONS_SQL,
    "monthly_baseline": MONTHLY_BASELINE_SQL,
    "monthly_peak": MONTHLY_PEAK_SQL,
    "monthly_tsc": MONTHLY_TSC_SQL,
    "month_summary": MONTH_SUMMARY_SQL,
    "quarter_summary": QUARTER_SUMMARY_SQL,
}

# ------------------------------------------------------------ stored store reports

REPORT_ROWS_CTE = """r0 AS (
  SELECT store_id,
    CASE WHEN regexp_full_match(sales_date, '[0-9]{6}') THEN CAST(try_strptime(sales_date, '%Y%m') AS DATE) END
      AS period,
    CAST(net_value_calculated AS DECIMAL(18,2)) AS net_value,
    tsc = 'True' AS is_tsc, net_value_ge_9000 = 'True' AS is_peak,
    coalesce(forecast_basis, '') AS basis, coalesce(portfolio_category, '') AS portfolio
  FROM month_report),
r1 AS (SELECT *, max(net_value) OVER (PARTITION BY store_id, period, basis, portfolio) AS top_ FROM r0),
rows AS (
  SELECT store_id, period, max(net_value) AS net_value,
    bool_or(is_tsc) FILTER (WHERE net_value = top_) AS is_tsc,
    bool_or(is_peak) FILTER (WHERE net_value = top_) AS is_peak, basis, portfolio
  FROM r1 GROUP BY store_id, period, basis, portfolio),
q_ranked AS (
  SELECT *, CAST(date_trunc('quarter', period) AS DATE) AS q_,
    row_number() OVER (PARTITION BY store_id, basis, date_trunc('quarter', period) ORDER BY period DESC) AS rn_
  FROM rows WHERE basis IN ('Basic Forecast', 'PEAK', 'TSC') AND portfolio = ''),
quarterly AS (
  SELECT store_id, max(period) AS period, CAST(sum(net_value) AS DECIMAL(18,2)) AS net_value,
    max(CASE WHEN rn_ = 1 THEN CAST(is_tsc AS INTEGER) END) = 1 AS is_tsc,
    max(CASE WHEN rn_ = 1 THEN CAST(is_peak AS INTEGER) END) = 1 AS is_peak,
    basis || ' Quartal' AS basis, '' AS portfolio, q_
  FROM q_ranked GROUP BY store_id, basis, q_),
quarter_end AS (
  SELECT store_id, period, net_value, is_tsc, is_peak, basis, 'Database Quartal' AS portfolio FROM rows
  WHERE basis = '' AND portfolio = 'Database' AND month(period) % 3 = 0),
summary AS (
  SELECT * FROM rows
  UNION ALL SELECT store_id, period, net_value, is_tsc, is_peak, basis, portfolio FROM quarterly
  UNION ALL SELECT * FROM quarter_end),
cumulative AS (
  SELECT store_id, period, CAST(sum(net_value) OVER (PARTITION BY store_id ORDER BY period
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS net_value,
    is_tsc, is_peak, 'Basic Forecast Quartal Summe' AS basis, '' AS portfolio
  FROM quarterly WHERE basis = 'Basic Forecast Quartal'),
slots AS (
  SELECT store_id,
    CAST(datediff('month', DATE '2018-01-01', CAST(date_trunc('quarter', period) AS DATE)) // 3 AS INTEGER) AS slot,
    basis, portfolio, net_value FROM summary),
series AS (
  SELECT store_id, [""" + ", ".join(
    f"coalesce(sum(CASE WHEN basis = 'Basic Forecast Quartal' AND portfolio = '' AND slot = {i} "
    f"THEN CAST(net_value AS DOUBLE) END), 0)" for i in range(8)) + """] AS y,
    CAST(coalesce(sum(CASE WHEN basis = 'TSC Quartal' AND portfolio = '' AND slot = 0 THEN net_value END), 0)
      AS DECIMAL(18,2)) AS tsc_offset
  FROM slots GROUP BY store_id)"""


def _quarterly_sql(basis: str) -> str:
    return ("WITH " + REPORT_ROWS_CTE + " SELECT store_id, period, net_value, is_tsc, is_peak, basis, portfolio "
            f"FROM quarterly WHERE basis = {_q(basis + ' Quartal')}")


STORE_SQL: dict[str, str] = {
    "store_quarter_summary": "WITH " + REPORT_ROWS_CTE + " SELECT * FROM summary",
    "quarterly_baseline": _quarterly_sql("Basic Forecast"),
    "quarterly_peak": _quarterly_sql("PEAK"),
    "quarterly_tsc": _quarterly_sql("TSC"),
    "portfolio_quarter_end": "WITH " + REPORT_ROWS_CTE + " SELECT * FROM quarter_end",
    "select_series": "WITH " + REPORT_ROWS_CTE
                     + " SELECT * FROM summary WHERE basis IN ('Basic Forecast Quartal', 'TSC Quartal')",
    "baseline_cumulative": "WITH " + REPORT_ROWS_CTE + " SELECT * FROM cumulative",
    "dense_series": "WITH " + REPORT_ROWS_CTE + " SELECT store_id, y FROM series",
    "attach_tsc_offset": "WITH " + REPORT_ROWS_CTE + " SELECT store_id, tsc_offset FROM series",
    "series_level_trend": "WITH " + REPORT_ROWS_CTE + """ SELECT store_id, y[1] AS level,
        ((y[5] - y[1]) + (y[6] - y[2]) + (y[7] - y[3]) + (y[8] - y[4])) / 16.0 AS trend FROM series""",
    "quarter_periods": """SELECT DISTINCT store_id, sales_date,
        year(CAST(try_strptime(sales_date, '%Y%m') AS DATE)) AS year,
        quarter(CAST(try_strptime(sales_date, '%Y%m') AS DATE)) AS quarter,
        CAST(date_trunc('quarter', CAST(try_strptime(sales_date, '%Y%m') AS DATE)) AS DATE) AS quarter_start
      FROM month_report""",
}

# ------------------------------------------------------------ topic records

PERSISTED_CTE = """persisted AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kafka_offset) AS rn_ FROM feed_records
    WHERE regexp_full_match(topic, '.*?persist')) WHERE rn_ = 1),
checked AS (
  SELECT *,
    CASE WHEN record_value IS NULL OR NOT coalesce(json_valid(record_value), false)
           OR json_type(record_value) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_extract_string(record_value, '$.postgres_pk'), '') = '' THEN 'missing_key' END
      AS reason
  FROM persisted)"""

TOPIC_SQL: dict[str, str] = {
    "topic_fanout_persist": "WITH " + PERSISTED_CTE
                            + " SELECT topic, kafka_offset, published_at, record_key, record_value FROM persisted",
    "sink_dead_letters": "WITH " + PERSISTED_CTE
                         + " SELECT topic, kafka_offset, reason FROM checked WHERE reason IS NOT NULL",
    "upsert_crm_accounts": "WITH " + PERSISTED_CTE + """,
      newest AS (
        SELECT *, json_extract_string(record_value, '$.postgres_pk') AS postgres_pk,
          row_number() OVER (PARTITION BY json_extract_string(record_value, '$.postgres_pk')
            ORDER BY published_at DESC, kafka_offset DESC) AS rn_
        FROM checked WHERE reason IS NULL AND topic = 'crm_account_persist')
      SELECT postgres_pk, """ + ", ".join(
        f"json_extract_string(record_value, '$.{f}') AS {f}" for f in (
            "account_id", "account_name", "sap_relation", "industry", "number_of_employees", "country",
            "updated_at", "key_account_manager")) + " FROM newest WHERE rn_ = 1",
}

# ------------------------------------------------------------ per-field and per-row steps

_PER_FIELD_COLUMNS = "pk, kafka_partition, kafka_offset"


def _per_field_sql(rule) -> str:
    return f"SELECT {_PER_FIELD_COLUMNS}, " + ", ".join(f"{rule(c)} AS {c}" for c in BUSINESS_FIELDS) + " FROM txn_feed"


_RENAMES = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in COUNTRY_RENAMES.items())

STEP_SQL: dict[str, str] = {
    "normalize_amounts": """SELECT kafka_partition, kafka_offset, net_value_calculated AS net_value_raw,
        replace(replace(net_value_calculated, '.', ''), ',', '.') AS net_value_text FROM txn_feed""",
    "blank_placeholders": _per_field_sql(lambda c: f"CASE WHEN {c} = '##' THEN '' ELSE {c} END"),
    "harmonize_countries": _per_field_sql(lambda c: f"CASE {c} {_RENAMES} ELSE {c} END"),
    "fill_missing_text": _per_field_sql(lambda c: f"coalesce({c}, '')"),
    "filter_nonzero": "WITH " + TYPED_CTE + """ SELECT pk, net_value FROM typed
        WHERE reject_reason IS NULL AND net_value <> 0""",
    "month_periods": "WITH " + TYPED_CTE + """ SELECT pk, sales_date,
        CAST(date_trunc('month', sales_date) AS DATE) AS period, strftime(sales_date, '%Y%m') AS period_text
        FROM typed WHERE sales_date IS NOT NULL""",
    "classify_revenue": "WITH " + MONTHLY_CTE + """ SELECT pk, period, net_value, basis FROM tagged
        WHERE portfolio_label = ''""",
    "filter_portfolio": "WITH " + MONTHLY_CTE + """ SELECT pk, period, net_value, portfolio FROM monthly
        WHERE portfolio = 'Database'""",
    "portfolio_cumulative": "WITH " + MONTH_SUMMARY_CTE + """ SELECT * FROM month_summary
        WHERE portfolio = 'Database'""",
    "baseline_floor": "WITH " + MONTH_SUMMARY_CTE + """ SELECT * FROM month_report
        WHERE basis = 'Basic Forecast'""",
    "upsert_leads": "WITH " + PERSISTED_CTE + """,
      newest AS (
        SELECT *, json_extract_string(record_value, '$.postgres_pk') AS postgres_pk,
          row_number() OVER (PARTITION BY json_extract_string(record_value, '$.postgres_pk')
            ORDER BY published_at DESC, kafka_offset DESC) AS rn_
        FROM checked WHERE reason IS NULL AND topic = 'lead_persist')
      SELECT postgres_pk, json_extract_string(record_value, '$.lead_id') AS lead_id,
        json_extract_string(record_value, '$.email_domain') AS email_domain,
        CASE WHEN TRY_CAST(json_extract_string(record_value, '$.score') AS DECIMAL(38,10))
                  = floor(TRY_CAST(json_extract_string(record_value, '$.score') AS DECIMAL(38,10)))
             THEN TRY_CAST(TRY_CAST(json_extract_string(record_value, '$.score') AS DECIMAL(38,10)) AS BIGINT) END
          AS score,
        json_extract_string(record_value, '$.stage') AS stage,
        json_extract_string(record_value, '$.updated_at') AS updated_at,
        json_extract_string(record_value, '$.campaign_code') AS campaign_code
      FROM newest WHERE rn_ = 1""",
}


def _keyed_month_summary_sql(keys: list[str]) -> str:
    """Month summary per series key, without the baseline floor."""
    k = ", ".join(keys)
    return "WITH " + TYPED_CTE + f""",
monthly AS (
  SELECT *, CAST(date_trunc('month', sales_date) AS DATE) AS period FROM typed
  WHERE reject_reason IS NULL AND net_value <> 0),
tagged AS (
  SELECT *, 'Basic Forecast' AS basis, '' AS portfolio_label FROM monthly WHERE NOT is_tsc AND NOT is_peak
  UNION ALL SELECT *, 'PEAK', '' FROM monthly WHERE is_peak
  UNION ALL SELECT *, 'TSC', '' FROM monthly WHERE is_tsc
  UNION ALL SELECT *, '', portfolio FROM monthly WHERE portfolio = 'Database'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {k}, basis, portfolio_label, period
    ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC) AS rn_ FROM tagged),
totals AS (
  SELECT {k}, period, sum(net_value) AS net_value,
    max(CASE WHEN rn_ = 1 THEN is_tsc END) AS is_tsc, max(CASE WHEN rn_ = 1 THEN is_peak END) AS is_peak,
    basis, portfolio_label AS portfolio
  FROM ranked GROUP BY {k}, period, basis, portfolio_label)
SELECT {k}, period,
  CAST(CASE WHEN portfolio <> '' THEN sum(net_value) OVER (PARTITION BY {k}, basis, portfolio ORDER BY period
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE net_value END AS DECIMAL(18,2)) AS net_value,
  is_tsc, is_peak, basis, portfolio FROM totals"""


STEP_SQL["month_summary_by_market_unit"] = _keyed_month_summary_sql(["region", "market_unit"])
STEP_SQL["seasonal_indices"] = "WITH " + REPORT_ROWS_CTE + """,
means AS (SELECT store_id, y, (y[1] + y[2] + y[3] + y[4]) / 4.0 AS a0, (y[5] + y[6] + y[7] + y[8]) / 4.0 AS a1
          FROM series),
seasons AS (SELECT store_id, y, a0, a1, unnest(range(0, 4)) AS season FROM means)
SELECT store_id, CAST(season AS INTEGER) AS season,
  CASE WHEN a0 = 0 OR a1 = 0 THEN NULL ELSE (y[season + 1] / a0 + y[season + 5] / a1) / 2 END AS seasonal_index
FROM seasons"""
