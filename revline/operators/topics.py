"""Topic records: routing persist topics to tables, validating JSON records,
diverting dead letters and upserting by the record's own key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revline.operators.settle import latest_by_key

PERSIST_PATTERN = ".*?persist"
RECORD_KEY = "postgres_pk"
RECORD_ORDER = ("published_at", "kafka_offset")

ACCOUNT_FIELDS = ("account_id", "account_name", "sap_relation", "industry", "number_of_employees",
                  "country", "updated_at", "key_account_manager")
LEAD_FIELDS = ("lead_id", "email_domain", "score", "stage", "updated_at", "campaign_code")


def whole_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (case-sensitive)."""
    return c.rlike(f"^(?:{pattern})\\z")


def persist_records(records: DataFrame, pattern: str = PERSIST_PATTERN) -> DataFrame:
    """Records of topics whose whole name matches ``pattern``; redeliveries once.

    New topics that match are picked up without any change, since the route
    is a predicate on the topic column, not a list of topics.
    """
    return records.where(whole_match(F.col("topic"), pattern)).dropDuplicates(["topic", "kafka_offset"])


_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: A bare number behind whole strings and other text, so that digits within strings are never taken for one.
_BARE_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def parsed_fields(value: Column) -> Column:
    """The record's top-level fields as a text map, or null unless the value is one complete JSON object.

    The value is parsed as the only element of an array and as a field with another one after it: text behind the object
    breaks one of them. Numbers keep the text in which they are written, except in records that nest objects or arrays.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    one = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", strict)
    closed = F.from_json(F.concat(F.lit('{"record":'), value, F.lit(',"end":1}')), "end int", strict)["end"] == 1
    nests = F.regexp_replace(value, _STRING, "").rlike(r"\{.*\{|\[")
    quoted = F.from_json(F.regexp_replace(value, _BARE_NUMBER, '$1"$2"'), "map<string,string>", strict)
    return F.when((F.size(one) == 1) & closed, F.when(nests, one[0]).otherwise(quoted))


def with_validation(records: DataFrame, key: str = RECORD_KEY) -> DataFrame:
    """Adds ``fields`` (text map) and ``reason``: 'bad_json', 'missing_key' or null."""
    r = records.withColumn("fields", parsed_fields(F.col("record_value")))
    k = F.col("fields")[key]
    reason = (F.when(F.col("fields").isNull(), F.lit("bad_json"))
              .when(k.isNull() | (k == ""), F.lit("missing_key")))
    return r.withColumn("reason", reason)


def dead_letters(persisted: DataFrame, key: str = RECORD_KEY) -> DataFrame:
    """Records the upsert cannot accept, with the reason."""
    v = with_validation(persisted, key)
    return v.where(F.col("reason").isNotNull()).select("topic", "kafka_offset", "reason")


def valid_records(records: DataFrame, key: str = RECORD_KEY) -> DataFrame:
    v = with_validation(records, key)
    return v.where(F.col("reason").isNull()).withColumn(key, F.col("fields")[key])


def upsert_records(records: DataFrame, fields: Sequence[str], key: str = RECORD_KEY,
                   order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """One row per key: the newest valid record's fields as text columns.

    A field the record lacks is null. Invalid records never reach the table.
    """
    v = valid_records(records, key).select(key, *order, "fields")
    newest = latest_by_key(v, [key], order)
    return newest.select(key, *[F.col("fields")[f].alias(f) for f in fields])


def whole_number(c: Column) -> Column:
    """Integral numeric text as bigint ('48', '48.0'); anything else null."""
    d = F.when(c.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"), F.trim(c).try_cast("decimal(38,10)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def crm_accounts(records: DataFrame) -> DataFrame:
    """The account table: newest valid record per key of the account topic."""
    acc = records.where(F.col("topic") == "crm_account_persist")
    return upsert_records(acc, ACCOUNT_FIELDS)


def leads(records: DataFrame) -> DataFrame:
    """The lead table: newest valid record per key of the lead topic; score as a number."""
    ld = records.where(F.col("topic") == "lead_persist")
    up = upsert_records(ld, LEAD_FIELDS)
    return up.withColumn("score", whole_number(F.col("score")))
