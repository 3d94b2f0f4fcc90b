"""Jobs over the rule table and the export payload schema, and the synthetic batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.payload import payload_violations
from vigil.operators.rule_versions import config_report
from vigil.operators.synthetic import synthetic_batch
from vigil.plans.alert_jobs import export
from vigil.plans.clock import next_business_date
from vigil.plans.quality_jobs import known_txn_types
from vigil.sources.tables import Tables


def rule_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule version's configuration checked against its template."""
    return config_report(Tables(spark, data_dir).read("rule_def"))


def payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the payload schema in what the export writes."""
    return payload_violations(export(spark, data_dir))


def synthetic_rows(spark: SparkSession, data_dir: str, per_account: int = 10, seed: int = 42) -> DataFrame:
    """A generated staged batch for the next business date: ten transactions
    per account of the master, the accounts and their customers.  ``entity``
    names the staging table's kind; columns of the other kinds are null."""
    t = Tables(spark, data_dir)
    parts = synthetic_batch(t.read("mst_account"), known_txn_types(t.read("ref_txn_type")),
                            next_business_date(t.read("load_batch")), per_account, seed)
    txn, accounts, customers = (part.withColumn("entity", F.lit(entity))
                                for part, entity in zip(parts, ("TXN", "ACCOUNT", "CUSTOMER")))
    return (txn.unionByName(accounts, allowMissingColumns=True)
            .unionByName(customers, allowMissingColumns=True))
