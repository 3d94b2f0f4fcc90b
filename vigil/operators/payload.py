"""Checks of exported alert payloads against the published payload schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED = ("alert_id", "business_date", "summary", "delivery", "rule", "account", "customer", "evidence",
            "transactions")
PRODUCTS = ("CARD", "LOAN", "DEPOSIT")
DIRECTIONS = ("CREDIT", "DEBIT")
MAX_TRANSACTIONS = 200

_S, _L = T.StringType(), T.LongType()
PAYLOAD = T.StructType([
    T.StructField("alert_id", _L), T.StructField("business_date", _S), T.StructField("summary", _S),
    T.StructField("delivery", T.StructType([T.StructField("id", _L), T.StructField("revision", _L)])),
    T.StructField("rule", T.StructType([T.StructField("code", _S), T.StructField("name", _S),
                                        T.StructField("version", _L)])),
    T.StructField("account", T.StructType([T.StructField("id", _S), T.StructField("product_type", _S)])),
    T.StructField("customer", T.StructType([T.StructField("id", _S)] +
                                           [T.StructField(n, _S) for n in ("name", "type", "country", "state")])),
    T.StructField("transactions", T.ArrayType(T.StructType(
        [T.StructField(n, _S) for n in ("transaction_id", "posting_date", "txn_ts", "txn_type", "direction")] +
        [T.StructField("amount", T.DoubleType())]))),
])


def payload_violations(export: DataFrame) -> DataFrame:
    """Number of payloads breaking each check (every check listed, zero
    included).  Unknown keys are tolerated."""
    p = F.from_json(F.col("payload"), PAYLOAD)
    rows = export.select(F.col("payload"), p.alias("p"))
    txns = F.coalesce(F.col("p.transactions"), F.array())

    def any_txn(cond) -> F.Column:
        return F.exists(txns, cond)

    keys = F.json_object_keys("payload")
    checks = {f"missing_{k}": ~F.coalesce(F.array_contains(keys, k), F.lit(False)) for k in REQUIRED}
    checks.update({
        "unparsable_payload": F.col("p").isNull(),
        "alert_id_below_1": F.col("p.alert_id") < 1,
        "business_date_not_a_date": F.col("p.business_date").isNotNull() &
        F.try_to_date(F.col("p.business_date"), "yyyy-MM-dd").isNull(),
        "summary_not_text": F.col("p.summary").isNull(),
        "delivery_incomplete": F.col("p.delivery.id").isNull() | F.col("p.delivery.revision").isNull(),
        "delivery_revision_below_1": F.col("p.delivery.revision") < 1,
        "rule_incomplete": F.col("p.rule.code").isNull() | F.col("p.rule.name").isNull() | F.col("p.rule.version").isNull(),
        "rule_version_below_1": F.col("p.rule.version") < 1,
        "account_incomplete": F.col("p.account.id").isNull(),
        "account_product_type_unknown": ~F.coalesce(F.col("p.account.product_type").isin(list(PRODUCTS)), F.lit(False)),
        "customer_id_missing": F.col("p.customer.id").isNull(),
        "evidence_not_object": ~F.coalesce(F.get_json_object("payload", "$.evidence").startswith("{"), F.lit(False)),
        "too_many_transactions": F.size(txns) > MAX_TRANSACTIONS,
        "transaction_incomplete": any_txn(lambda t: t["transaction_id"].isNull() | t["posting_date"].isNull() |
                                          t["txn_type"].isNull() | t["direction"].isNull() | t["amount"].isNull()),
        "transaction_direction_unknown": any_txn(lambda t: ~F.coalesce(t["direction"].isin(list(DIRECTIONS)), F.lit(False))),
        "transaction_amount_not_positive": any_txn(lambda t: F.coalesce(t["amount"] <= 0, F.lit(False))),
    })
    counts = rows.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()],
                      F.count(F.lit(1)).alias("_payloads"))
    structs = [F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("violations"),
                        F.col("_payloads").cast("bigint").alias("payloads")) for name in checks]
    return counts.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
