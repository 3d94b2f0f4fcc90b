"""Declared schemas of the monitoring tables.

Staged data is read with these schemas instead of trusting what a file says
about itself, so a feed with a drifting layout fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TOTAL = T.DecimalType(29, 4)

_S, _D, _TS, _L, _I = T.StringType(), T.DateType(), T.TimestampNTZType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TXN_COLUMNS = (
    ("transaction_id", _S), ("account_id", _S), ("txn_type", _S), ("direction", _S),
    ("amount", MONEY), ("currency", _S), ("txn_ts", _TS), ("posting_date", _D),
    ("channel", _S), ("counterparty_name", _S), ("counterparty_account", _S),
    ("counterparty_country", _S), ("merchant_category_code", _S), ("description", _S),
    ("batch_id", _S),
)

ACCOUNT_COLUMNS = (
    ("account_id", _S), ("primary_customer_id", _S), ("product_type", _S), ("product_subtype", _S),
    ("status", _S), ("open_date", _D), ("close_date", _D), ("currency", _S), ("branch_code", _S),
    ("credit_limit", MONEY),
)

CUSTOMER_COLUMNS = (
    ("customer_id", _S), ("customer_type", _S), ("full_name", _S), ("birth_or_formation_dt", _D),
    ("customer_since", _D), ("country_code", _S), ("state_code", _S), ("status", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "mst_txn": _schema(*TXN_COLUMNS, ("created_ts", _TS)),
    "stg_txn": _schema(*TXN_COLUMNS),
    "mst_account": _schema(*ACCOUNT_COLUMNS, ("batch_id", _S), ("created_ts", _TS), ("updated_ts", _TS)),
    "stg_account": _schema(("stg_id", _L), *ACCOUNT_COLUMNS, ("batch_id", _S)),
    "mst_customer": _schema(*CUSTOMER_COLUMNS, ("batch_id", _S), ("created_ts", _TS), ("updated_ts", _TS)),
    "stg_customer": _schema(("stg_id", _L), *CUSTOMER_COLUMNS, ("batch_id", _S)),
    "ref_txn_type": _schema(("txn_type", _S), ("is_cash", _S), ("description", _S)),
    "rule_def": _schema(
        ("rule_id", _L), ("rule_code", _S), ("version", _I), ("name", _S), ("description", _S),
        ("template_code", _S), ("status", _S), ("suppress_days", _I), ("config", _S),
        ("created_ts", _TS), ("created_by", _S),
    ),
    "load_batch": _schema(
        ("batch_id", _S), ("business_date", _D), ("status", _S), ("registered_ts", _TS),
        ("loaded_ts", _TS), ("promoted_ts", _TS), ("cleaned_ts", _TS), ("superseded_by", _S),
        ("error_msg", _S), ("txn_promoted_cnt", _L),
    ),
    "alert": _schema(
        ("alert_id", _L), ("rule_id", _L), ("rule_code", _S), ("rule_version", _I),
        ("business_date", _D), ("account_id", _S), ("customer_id", _S), ("product_type", _S),
        ("summary", _S), ("evidence", _S), ("run_id", _L), ("created_ts", _TS),
        ("handed_off_ts", _TS), ("handed_off_by", _S), ("customer_snapshot", _S), ("delivery_id", _L),
    ),
    "alert_delivery": _schema(
        ("delivery_id", _L), ("business_date", _D), ("revision", _I), ("status", _S),
        ("created_ts", _TS), ("ready_ts", _TS), ("confirmed_ts", _TS), ("confirmed_by", _S),
        ("confirmation_channel", _S), ("confirmation_reference", _S),
    ),
    "consumer_action": _schema(
        ("action_id", _L), ("action_ts", _TS), ("kind", _S), ("actor", _S), ("delivery_id", _L),
        ("alert_ids", T.ArrayType(_L)), ("reason", _S), ("ref_action_id", _L), ("resolution", _S),
        ("note", _S), ("channel", _S), ("received_count", _L), ("received_checksum", _S),
        ("reference", _S), ("file_name", _S), ("line_no", _I), ("raw_line", _S),
    ),
    "alert_txn": _schema(("alert_id", _L), ("transaction_id", _S), ("posting_date", _D)),
    "rule_run": _schema(
        ("run_id", _L), ("rule_id", _L), ("rule_code", _S), ("business_date", _D), ("status", _S),
        ("started_ts", _TS), ("ended_ts", _TS), ("alerts_created", _L), ("error_msg", _S),
    ),
    "nightly_run": _schema(
        ("run_id", _L), ("business_date", _D), ("batch_id", _S), ("step", _S), ("status", _S),
        ("started_ts", _TS), ("ended_ts", _TS), ("message", _S),
    ),
    # kept by the jobs themselves, so a folder of tables need not have them
    "alert_event": _schema(
        ("event_id", _L), ("event_type", _S), ("alert_id", _L), ("rule_code", _S), ("account_id", _S),
        ("business_date", _D), ("delivery_id", _L), ("reason", _S), ("created_ts", _TS),
    ),
    "delivery_total": _schema(
        ("delivery_id", _L), ("alert_count", _L), ("rule_counts", _S), ("checksum", _S), ("published_ts", _TS),
    ),
    "case_alert": _schema(("customer_id", _S), ("alert_id", _L), ("added_ts", _TS)),
    "reject_report": _schema(
        ("batch_id", _S), ("entity", _S), ("rule_id", _S), ("reject_count", _L), ("sample", T.ArrayType(_S)), ("reason", _S),
    ),
}

#: Tables that start empty where the folder has none.
MADE_HERE = ("alert_event", "case_alert", "delivery_total", "reject_report")
