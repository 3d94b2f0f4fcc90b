"""Detection jobs over the promoted history.

Every job takes the folder holding the tables; the as-of day is the latest
posting day of the history and the business date is the day after.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.filters import cash_types, filter_column
from vigil.functions.rules import ROLES, Rule, active_rules, check_config
from vigil.functions.templates import ADDED
from vigil.operators.detection import detect, evidence_links, latest_posting_day
from vigil.rulebook import shipped_rule
from vigil.session import new_work_dir
from vigil.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass
class DetectionInputs:
    txn: DataFrame
    account: DataFrame
    cash: tuple[str, ...]
    rules: list[Rule]
    as_of: dt.date
    activity: DataFrame | None = None

    @property
    def business_date(self) -> dt.date:
        return self.as_of + dt.timedelta(days=1)


def load_inputs(spark: SparkSession, data_dir: str, templates: tuple[str, ...] | None = None,
                as_of: dt.date | None = None) -> DetectionInputs:
    tables = Tables(spark, data_dir)
    txn = tables.read("mst_txn")
    rules = active_rules(tables.read("rule_def"))
    if templates is not None:
        rules = [r for r in rules if r.template in templates]
    return DetectionInputs(
        txn=txn, account=tables.read("mst_account"), cash=cash_types(tables.read("ref_txn_type")),
        rules=rules, as_of=as_of or latest_posting_day(txn))


def run_rules(inputs: DetectionInputs, out: str) -> tuple[DataFrame, dict[str, str]]:
    """Hits of all rules, and the error of each rule that failed.

    All rules share one scan.  Only if that fails do they run one by one, so
    that a broken rule costs no hits but its own.
    """
    spark = inputs.txn.sparkSession

    def run(rules: list[Rule], name: str) -> DataFrame:
        for rule in rules:
            if rule.template in ADDED:
                check_config(rule)
        path = f"{out}/hits/{name}"
        detect(inputs.txn, inputs.account, rules, inputs.as_of, inputs.cash, inputs.activity).write.parquet(path)
        return spark.read.parquet(path)

    try:
        return run(inputs.rules, "all"), {}
    except Exception as error:
        log.warning("the shared scan failed, running rule by rule: %s", error)
    hits, failed = detect(inputs.txn, inputs.account, [], inputs.as_of, inputs.cash), {}
    for rule in inputs.rules:
        try:
            hits = hits.unionByName(run([rule], rule.rule_code))
        except Exception as error:
            log.error("rule %s failed: %s", rule.rule_code, error)
            failed[rule.rule_code] = str(error)[:1000]
    return hits, failed


def scan_with(spark: SparkSession, data_dir: str, rules: list[Rule]) -> DataFrame:
    """Hits of all ACTIVE rules and of further ``rules``, such as those of added
    templates, in one scan.  A rule that fails costs no hits but its own."""
    inputs = load_inputs(spark, data_dir)
    every = replace(inputs, rules=[*inputs.rules, *rules])
    hits, _ = run_rules(every, new_work_dir(spark, "scan"))
    return _with_version(hits, every.rules)


def _pct(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    return F.round(F.try_divide(numerator, denominator), scale).cast(f"decimal({precision},{scale})")


def _template_job(spark: SparkSession, data_dir: str, template: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir, (template,))
    return detect(inputs.txn, inputs.account, inputs.rules, inputs.as_of, inputs.cash)


def _head() -> list[str]:
    return ["rule_code", "account_id", "customer_id", "product_type"]


def aggregate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """AGGREGATE rules: filtered count and sum over a trailing window."""
    hits = _template_job(spark, data_dir, "AGGREGATE")
    return hits.select(*_head(), "txn_count", "total")


def flow_through_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """FLOW_THROUGH rules: large money in and most of it out again."""
    hits = _template_job(spark, data_dir, "FLOW_THROUGH")
    return _flow_columns(hits, _head())


def _flow_columns(hits: DataFrame, head: list[str]) -> DataFrame:
    return hits.select(*head, "total_in", "total_out",
                       _pct(F.col("total_out") * 100, F.col("total_in"), 1, 10).alias("out_pct"))


def sequence_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """SEQUENCE rules: a 'then' event on the as-of day after enough 'first' events."""
    hits = _template_job(spark, data_dir, "SEQUENCE")
    return _sequence_columns(hits, _head())


def _sequence_columns(hits: DataFrame, head: list[str]) -> DataFrame:
    return hits.select(*head, "first_total", "then_total",
                       _pct(F.col("then_total") * 100, F.col("first_total"), 1, 10).alias("then_pct_of_first"))


def dormant_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """DORMANT_REACTIVATION rules: long-quiet accounts moving money today."""
    hits = _template_job(spark, data_dir, "DORMANT_REACTIVATION")
    return hits.select(*_head(), "total", "last_activity")


def baseline_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """BASELINE_DEVIATION rules: today far above the account's own daily average."""
    inputs = load_inputs(spark, data_dir, ("BASELINE_DEVIATION",))
    hits = detect(inputs.txn, inputs.account, inputs.rules, inputs.as_of, inputs.cash)
    return _baseline_columns(hits, inputs.rules, _head())


def _baseline_columns(hits: DataFrame, rules: list[Rule], head: list[str]) -> DataFrame:
    days = F.lit(None).cast("int")
    for r in rules:
        if r.template == "BASELINE_DEVIATION":
            days = F.when(F.col("rule_code") == r.rule_code, F.lit(r.int_param("baseline_days"))).otherwise(days)
    return hits.select(
        *head, F.col("today").cast("decimal(29,4)").alias("today"),
        _pct(F.col("base"), days, 2, 29).alias("baseline_daily_average"),
        _pct(F.col("today") * days, F.col("base"), 1, 29).alias("ratio"),
        F.col("active_days").alias("baseline_active_days"))


def new_attribute_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """NEW_ATTRIBUTE rules: as-of-day values the account has not used lately."""
    hits = _template_job(spark, data_dir, "NEW_ATTRIBUTE")
    return hits.select(*_head(), "new_values", "txn_count", "total")


def all_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ACTIVE rule on the as-of day in one job."""
    inputs = load_inputs(spark, data_dir)
    return _with_version(detect(inputs.txn, inputs.account, inputs.rules, inputs.as_of, inputs.cash),
                         inputs.rules)


def _with_version(hits: DataFrame, rules: list[Rule]) -> DataFrame:
    version = F.lit(None).cast("int")
    for r in rules:
        version = F.when(F.col("rule_code") == r.rule_code, F.lit(r.version)).otherwise(version)
    return hits.select("rule_code", version.alias("rule_version"), "account_id", "customer_id", "product_type")


def hit_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence transactions of every hit, at most 200 per alert."""
    inputs = load_inputs(spark, data_dir)
    hits = detect(inputs.txn, inputs.account, inputs.rules, inputs.as_of, inputs.cash)
    return evidence_links(inputs.txn, hits, inputs.rules, inputs.as_of, inputs.cash)


def filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amounts each filter of each ACTIVE rule matches over the whole
    history, all filters evaluated in one pass."""
    tables = Tables(spark, data_dir)
    rules = active_rules(tables.read("rule_def"))
    cash = cash_types(tables.read("ref_txn_type"))
    measures, entries = [], []
    for i, r in enumerate(rules):
        for role in ROLES.get(r.template, ("filter",)):
            f = filter_column(r.filter(role), cash)
            name = f"f{len(entries)}"
            measures += [F.count(F.when(f, 1)).alias(name + "_n"), F.sum(F.when(f, F.col("amount"))).alias(name + "_s")]
            entries.append((r.rule_code, role, name))
    totals = tables.read("mst_txn").agg(*measures)
    structs = [F.struct(F.lit(code).alias("rule_code"), F.lit(role).alias("role"),
                        F.col(name + "_n").cast("bigint").alias("matched_rows"),
                        F.col(name + "_s").cast("decimal(29,4)").alias("matched_amount"))
               for code, role, name in entries]
    return totals.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


def _shipped(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    txn = tables.read("mst_txn")
    rule = shipped_rule(code)
    cash = cash_types(tables.read("ref_txn_type")) if rule.template in ("AGGREGATE", "FLOW_THROUGH",
                                                                          "BASELINE_DEVIATION") else ()
    return detect(txn, tables.read("mst_account"), [rule], latest_posting_day(txn), cash)


ACCOUNT_HEAD = ["account_id", "customer_id", "product_type"]


def large_cash_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose cash on the as-of day totals more than 10,000."""
    return _shipped(spark, data_dir, "LARGE_CASH_DAILY").select(*ACCOUNT_HEAD, "txn_count", "total")


def structuring_cash_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit accounts splitting cash deposits under the reporting line."""
    return _shipped(spark, data_dir, "STRUCTURING_CASH_DEPOSITS").select(*ACCOUNT_HEAD, "txn_count", "total")


def card_cash_advance_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card accounts drawing many cash advances within a week."""
    return _shipped(spark, data_dir, "CARD_CASH_ADVANCE_VELOCITY").select(*ACCOUNT_HEAD, "txn_count", "total")


def rapid_movement_of_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit accounts passing large incoming funds straight out again."""
    return _flow_columns(_shipped(spark, data_dir, "RAPID_MOVEMENT_OF_FUNDS"), ACCOUNT_HEAD)


def credit_balance_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card accounts overpaid and then refunded the credit balance."""
    return _sequence_columns(_shipped(spark, data_dir, "CREDIT_BALANCE_REFUND"), ACCOUNT_HEAD)


def loan_early_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans paid off soon after a disbursement of comparable size."""
    return _sequence_columns(_shipped(spark, data_dir, "LOAN_EARLY_PAYOFF"), ACCOUNT_HEAD)


def dormant_deposit_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit accounts silent for half a year that suddenly move money."""
    return _shipped(spark, data_dir, "DORMANT_REACTIVATION").select(*ACCOUNT_HEAD, "total", "last_activity")


def debit_spike_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits far above the account's own daily habit."""
    hits = _shipped(spark, data_dir, "DEBIT_SPIKE_VS_BASELINE")
    return _baseline_columns(hits, [shipped_rule("DEBIT_SPIKE_VS_BASELINE")], ACCOUNT_HEAD)


def new_counterparty_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wires to a counterparty country the account has not used lately."""
    return _shipped(spark, data_dir, "NEW_COUNTERPARTY_COUNTRY").select(*ACCOUNT_HEAD, "new_values", "txn_count",
                                                                          "total")
