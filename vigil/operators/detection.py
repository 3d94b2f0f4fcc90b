"""Detection: the six rule templates evaluated over the transaction history.

All rules of one run share work:

* AGGREGATE, FLOW_THROUGH and BASELINE_DEVIATION read one pruned
  posting-day range once and aggregate it in two levels, first per
  (account, posting day) and then per account.  Every rule contributes
  conditional sums and counts to the same two aggregations.  The first level
  bounds what a very busy account sends through the shuffle to one row per
  day, whatever its number of transactions.  Templates added by the user
  contribute their aggregates to the same scan.
* DORMANT_REACTIVATION starts from the as-of day: the few accounts whose
  total reaches the threshold are then looked up in the history (quiet
  period, last activity), so the long dormancy period never widens the
  shared scan.
* SEQUENCE rules share one scan, restricted to accounts with a 'then' row
  on the as-of day, that tags each row with the (rule, role) pairs it
  matches; the per-account 'then' summary is joined back to the 'first' rows
  to apply the timestamp order.
* NEW_ATTRIBUTE rules compare as-of-day values with the distinct
  (account, value) pairs of the baseline days through an anti join.

Accounts are joined after aggregation, so the account master never meets the
raw transaction rows.  All thresholds compare exact decimals, and ratios are
tested by cross-multiplication; division only happens for display values.
Expressions are built as Spark SQL text, one call per expression.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.filters import filter_sql
from vigil.functions.rules import Rule
from vigil.functions.sql import case_by_rule, q
from vigil.functions.templates import ADDED
from vigil.operators.activity import last_activity

TOTAL = T.DecimalType(29, 4)
AGG_FAMILY = ("AGGREGATE", "FLOW_THROUGH", "BASELINE_DEVIATION")

# Uniform result of every template, before the account join.
METRIC_FIELDS: tuple[tuple[str, str], ...] = (
    ("rule_code", "STRING"),
    ("hit", "BOOLEAN"),
    ("txn_count", "BIGINT"),
    ("total", "DECIMAL(29,4)"),
    ("total_in", "DECIMAL(29,4)"),
    ("total_out", "DECIMAL(29,4)"),
    ("today", "DECIMAL(29,4)"),
    ("base", "DECIMAL(29,4)"),
    ("active_days", "INT"),
    ("first_total", "DECIMAL(29,4)"),
    ("then_total", "DECIMAL(29,4)"),
    ("last_recent", "DATE"),
    ("new_values", "ARRAY<STRING>"),
    ("measures", "STRING"),  # of a template added by the user, as JSON
)
METRIC_NAMES = tuple(name for name, _ in METRIC_FIELDS if name != "hit")
SPREAD = 16  # groups of one account's rows where they meet a summary of the account


def latest_posting_day(txn: DataFrame) -> dt.date | None:
    """Latest posting day present in the history (one scalar to the driver)."""
    return txn.agg(F.max("posting_date").alias("d")).first()["d"]


def _days(day: dt.date, n: int) -> dt.date:
    return day - dt.timedelta(days=n)


def metric_struct_sql(values: dict[str, str]) -> str:
    """named_struct of all metric fields, missing ones as typed nulls."""
    fields = ", ".join(f"'{name}', CAST({values.get(name, 'NULL')} AS {dtype})" for name, dtype in METRIC_FIELDS)
    return f"named_struct({fields})"


def metric_columns_sql(values: dict[str, str]) -> list[str]:
    """The metric fields (without the hit flag) as select expressions."""
    return [f"CAST({values.get(n, 'NULL')} AS {t}) AS {n}" for n, t in METRIC_FIELDS if n != "hit"]


def money_sql(col: str) -> str:
    """A sum of sums of money, or a count in its place, as decimal(29,4)."""
    return f"CAST({col} AS DECIMAL(29,4))"


def _exprs(texts: Iterable[str]) -> list:
    return [F.expr(t) for t in texts]


class _AggFamily:
    """Builds the two-level aggregation shared by the aggregate-style rules."""

    def __init__(self, rules: Sequence[Rule], day: dt.date, cash: Iterable[str]):
        self.rules = list(rules)
        self.day = day
        self.cash = tuple(cash)
        self.d = q(day)

    def lookback(self) -> int:
        return max(r.lookback_days() for r in self.rules)

    def _f(self, r: Rule, role: str = "filter") -> str:
        return filter_sql(r.filter(role), self.cash)

    def row_predicate(self) -> str:
        preds = []
        for r in self.rules:
            if r.template == "FLOW_THROUGH":
                preds.append(f"({self._f(r, 'in')} OR {self._f(r, 'out')})")
            else:
                preds.append(self._f(r))
        return " OR ".join(preds)

    def level1(self) -> list[str]:
        """Per (account, posting day) measures."""
        out = []
        for i, r in enumerate(self.rules):
            p = f"r{i}_"
            if r.template in ("AGGREGATE", "BASELINE_DEVIATION"):
                back = r.int_param("window_days") - 1 if r.template == "AGGREGATE" else r.int_param("baseline_days")
                f = f"{self._f(r)} AND posting_date >= {q(_days(self.day, back))}"
                out += [f"count(CASE WHEN {f} THEN 1 END) AS {p}cnt",
                        f"sum(CASE WHEN {f} THEN amount END) AS {p}sum"]
            elif r.template == "FLOW_THROUGH":
                win = f"posting_date >= {q(_days(self.day, r.int_param('window_days') - 1))}"
                fin, fout = f"{self._f(r, 'in')} AND {win}", f"{self._f(r, 'out')} AND {win}"
                out += [f"count(CASE WHEN {fin} THEN 1 END) AS {p}inc",
                        f"sum(CASE WHEN {fin} THEN amount END) AS {p}in",
                        f"count(CASE WHEN {fout} THEN 1 END) AS {p}outc",
                        f"sum(CASE WHEN {fout} THEN amount END) AS {p}out"]
            else:
                f = f"{self._f(r)} AND posting_date >= {q(_days(self.day, r.lookback_days()))}"
                out += [f"count(CASE WHEN {f} THEN 1 END) AS {p}cnt",
                        *(f"{e} FILTER (WHERE {f}) AS {p}d_{name}" for name, e in ADDED[r.template].days(r).items())]
        return out

    def level2(self) -> list[str]:
        """Per account measures, built from the day rows."""
        on_d = f"posting_date = {self.d}"
        out = []
        for i, r in enumerate(self.rules):
            p = f"r{i}_"
            if r.template == "AGGREGATE":
                out += [f"coalesce(sum({p}cnt), 0) AS {p}cnt", f"sum({p}sum) AS {p}sum",
                        f"coalesce(sum(CASE WHEN {on_d} THEN {p}cnt END), 0) AS {p}on_d"]
            elif r.template == "FLOW_THROUGH":
                out += [f"coalesce(sum({p}inc), 0) AS {p}inc", f"sum({p}in) AS {p}in",
                        f"coalesce(sum({p}outc), 0) AS {p}outc", f"sum({p}out) AS {p}out",
                        f"coalesce(sum(CASE WHEN {on_d} THEN {p}inc + {p}outc END), 0) AS {p}on_d"]
            elif r.template == "BASELINE_DEVIATION":
                in_base = (f"posting_date < {self.d} AND "
                           f"posting_date >= {q(_days(self.day, r.int_param('baseline_days')))}")
                metric = f"{p}cnt" if r.config.get("metric", "SUM") == "COUNT" else f"{p}sum"
                out += [f"coalesce(sum(CASE WHEN {on_d} THEN {p}cnt END), 0) AS {p}on_d",
                        f"sum(CASE WHEN {on_d} THEN {metric} END) AS {p}today",
                        f"sum(CASE WHEN {in_base} THEN {metric} END) AS {p}base",
                        f"coalesce(sum(CASE WHEN {in_base} THEN {p}cnt END), 0) AS {p}base_rows",
                        f"count(CASE WHEN {in_base} AND {p}cnt > 0 THEN 1 END) AS {p}active"]
            else:
                days = {name: f"{p}d_{name}" for name in ADDED[r.template].days(r)}
                out += [f"coalesce(sum({p}cnt), 0) AS {p}cnt", f"coalesce(sum(CASE WHEN {on_d} THEN {p}cnt END), 0) AS {p}on_d",
                        *(f"{e.format(**days)} AS {p}{name}" for name, e in ADDED[r.template].accounts(r).items())]
        return out

    def results(self) -> list[str]:
        """One metric struct per rule, from the per-account columns."""
        structs = []
        m = money_sql
        for i, r in enumerate(self.rules):
            p = f"r{i}_"
            code = q(r.rule_code)
            if r.template == "AGGREGATE":
                hit = (f"{p}on_d > 0 AND {p}cnt >= {q(r.int_param('min_count', 1))} "
                       f"AND {m(p + 'sum')} >= {q(r.dec_param('min_sum', 0))}")
                structs.append(metric_struct_sql({"rule_code": code, "hit": hit, "txn_count": f"{p}cnt",
                                                  "total": m(p + "sum")}))
            elif r.template == "FLOW_THROUGH":
                hit = (f"{p}on_d > 0 AND {p}inc > 0 AND {p}outc > 0 AND {m(p + 'in')} >= {q(r.dec_param('min_in'))} "
                       f"AND {m(p + 'out')} * 100 >= {m(p + 'in')} * {q(r.dec_param('min_out_pct'))}")
                structs.append(metric_struct_sql({"rule_code": code, "hit": hit, "total_in": m(p + "in"),
                                                  "total_out": m(p + "out")}))
            elif r.template == "BASELINE_DEVIATION":
                n = r.int_param("baseline_days")
                hit = (f"{p}on_d > 0 AND {p}base_rows > 0 AND {p}active >= {q(r.int_param('min_active_days', 1))} "
                       f"AND {m(p + 'today')} >= {q(r.dec_param('min_value', 0))} "
                       f"AND {m(p + 'today')} * {n} >= {q(r.dec_param('multiplier'))} * {m(p + 'base')}")
                structs.append(metric_struct_sql({"rule_code": code, "hit": hit, "today": m(p + "today"),
                                                  "base": m(p + "base"), "active_days": f"{p}active"}))
            else:
                found = {name: p + name for name in ADDED[r.template].accounts(r)}
                pairs = ", ".join(f"'{name}', {column}" for name, column in found.items())
                structs.append(metric_struct_sql({
                    "rule_code": code, "hit": f"{p}on_d > 0 AND ({ADDED[r.template].hit(r).format(**found)})",
                    "txn_count": f"{p}cnt", "measures": f"to_json(named_struct({pairs}))"}))
        return structs

    def hits(self, txn: DataFrame) -> DataFrame:
        start = _days(self.day, self.lookback())
        rows = txn.where(F.expr(f"posting_date >= {q(start)} AND posting_date <= {self.d} AND ({self.row_predicate()})"))
        days = rows.groupBy("account_id", "posting_date").agg(*_exprs(self.level1()))
        accounts = days.groupBy("account_id").agg(*_exprs(self.level2()))
        return (accounts.select("account_id", F.expr(f"explode(array({', '.join(self.results())})) AS m"))
                .where("m.hit").select("account_id", *[f"m.{n}" for n in METRIC_NAMES]))


def _dormant_hits(txn: DataFrame, rules: Sequence[Rule], day: dt.date, cash: Iterable[str],
                  activity: DataFrame | None = None) -> DataFrame:
    """DORMANT_REACTIVATION, candidates first: accounts whose filtered total
    on the as-of day reaches the threshold (a handful) are looked up once in
    two columns of the history, or in the calendar of active days if there is
    one: their last earlier day tells whether they were quiet for long enough."""
    cash = tuple(cash)
    d = q(day)
    measures, structs = [], []
    for i, r in enumerate(rules):
        f = filter_sql(r.filter(), cash)
        measures += [f"count(CASE WHEN {f} THEN 1 END) AS r{i}_cnt", f"sum(CASE WHEN {f} THEN amount END) AS r{i}_sum"]
        hit = f"r{i}_cnt > 0 AND r{i}_sum >= {q(r.dec_param('min_total'))}"
        structs.append(metric_struct_sql({"rule_code": q(r.rule_code), "hit": hit, "txn_count": f"r{i}_cnt",
                                          "total": f"r{i}_sum"}))
    today = txn.where(F.expr(f"posting_date = {d}")).groupBy("account_id").agg(*_exprs(measures))
    found = (today.select("account_id", F.expr(f"explode(array({', '.join(structs)})) AS m")).where("m.hit")
             .select("account_id", *[f"m.{n}" for n in METRIC_NAMES], F.expr(
                 "CAST(" + case_by_rule({r.rule_code: str(r.int_param("dormant_days")) for r in rules}, "NULL",
                                        "m.rule_code") + " AS INT) AS _quiet_days")))
    asked = found.select("account_id").distinct()
    if activity is None:
        last = (txn.where(F.expr(f"posting_date < {d}")).select("account_id", "posting_date").join(asked, "account_id", "left_semi")
                .groupBy("account_id").agg(F.expr("max(posting_date) AS _last")))
    else:
        last = last_activity(activity.join(asked, "account_id", "left_semi"), day).withColumnRenamed("last_day", "_last")
    names = [n if n != "last_recent" else "_last AS last_recent" for n in METRIC_NAMES]
    return (found.join(last, "account_id", "left")
            .where(F.expr(f"_last IS NULL OR _last < date_sub({d}, _quiet_days)"))
            .selectExpr("account_id", *names))


def _sequence_hits(txn: DataFrame, rules: Sequence[Rule], day: dt.date, cash: Iterable[str]) -> DataFrame:
    """SEQUENCE: 'then' rows on the as-of day preceded, by timestamp, by 'first' rows.

    The 'first' rows of an account meet the day's summary in ``SPREAD`` groups
    and are summed there, so one very busy account is not a single task's work."""
    cash = tuple(cash)
    d = q(day)
    tags, then_any = [], []
    for r in rules:
        then_f = filter_sql(r.filter("then"), cash)
        first_f = filter_sql(r.filter("first"), cash)
        then_any.append(then_f)
        start_r = q(_days(day, r.int_param("within_days")))
        tags.append(f"CASE WHEN {then_f} AND posting_date = {d} "
                    f"THEN named_struct('rule_code', {q(r.rule_code)}, 'role', 'then') END")
        tags.append(f"CASE WHEN {first_f} AND posting_date >= {start_r} "
                    f"THEN named_struct('rule_code', {q(r.rule_code)}, 'role', 'first') END")
    start = _days(day, max(r.lookback_days() for r in rules))
    active = txn.where(F.expr(f"posting_date = {d} AND ({' OR '.join(then_any)})")).select("account_id").distinct()
    tagged = (txn.where(F.expr(f"posting_date >= {q(start)} AND posting_date <= {d}"))
              .join(active, "account_id", "left_semi")
              .select("account_id", "amount", "txn_ts",
                      F.expr(f"explode(array_compact(array({', '.join(tags)}))) AS tag"))
              .select("account_id", "amount", "txn_ts", "tag.rule_code", "tag.role"))
    then_agg = (tagged.where("role = 'then'").groupBy("rule_code", "account_id")
                .agg(F.expr("sum(amount) AS then_total"), F.expr("max(txn_ts) AS then_ts")))
    firsts = (tagged.where("role = 'first'")
              .select("rule_code", "account_id", "amount", F.col("txn_ts").alias("f_ts"),
                      F.expr(f"CAST(pmod(xxhash64(txn_ts, amount), {SPREAD}) AS INT) AS share"))
              .join(then_agg.withColumn("share", F.expr(f"explode(sequence(0, {SPREAD - 1}))")), ["rule_code", "account_id", "share"])
              .where("f_ts < then_ts")
              .groupBy("rule_code", "account_id", "then_total")
              .agg(F.expr("sum(amount) AS first_total")))
    conds = {r.rule_code: (f"first_total >= {q(r.dec_param('first_min_total', 0))} "
                           f"AND then_total >= {q(r.dec_param('then_min_total', 0))} "
                           f"AND then_total * 100 >= first_total * {q(r.dec_param('then_min_pct_of_first', 0))}")
             for r in rules}
    return (firsts.where(F.expr(case_by_rule(conds, "false")))
            .selectExpr("account_id", *metric_columns_sql({"rule_code": "rule_code", "first_total": "first_total",
                                                           "then_total": "then_total"})))


def new_attribute_rows(txn: DataFrame, rule: Rule, day: dt.date, cash: Iterable[str]) -> DataFrame:
    """As-of-day rows of one NEW_ATTRIBUTE rule whose value the account did
    not use in the baseline days, for accounts active enough in them."""
    attr = rule.config["attribute"]
    n = rule.int_param("baseline_days")
    d = q(day)
    in_base = f"posting_date >= {q(_days(day, n))} AND posting_date < {d}"
    candidates = (txn.where(F.expr(f"posting_date = {d} AND {filter_sql(rule.filter(), tuple(cash))} "
                                   f"AND {attr} IS NOT NULL AND trim({attr}) <> ''"))
                  .select("account_id", F.col(attr).alias("value"), "amount", "transaction_id", "posting_date"))
    who = candidates.select("account_id").distinct()
    history = txn.where(F.expr(in_base)).join(who, "account_id", "left_semi")
    baseline_pairs = (history.where(F.col(attr).isNotNull())
                      .select("account_id", F.col(attr).alias("value")).distinct())
    active = (history.select("account_id", "posting_date").distinct()
              .groupBy("account_id").agg(F.expr("count(1) AS active_days"))
              .where(F.expr(f"active_days >= {q(rule.int_param('min_active_days', 1))}")))
    return (candidates.join(baseline_pairs, ["account_id", "value"], "left_anti")
            .join(active, "account_id", "left_semi")
            .withColumn("rule_code", F.lit(rule.rule_code)))


def _new_attribute_hits(txn: DataFrame, rule: Rule, day: dt.date, cash: Iterable[str]) -> DataFrame:
    rows = new_attribute_rows(txn, rule, day, cash)
    per_value = rows.groupBy("account_id", "value").agg(F.expr("count(1) AS n"), F.expr("sum(amount) AS s"))
    per_account = per_value.groupBy("account_id").agg(
        F.expr("array_sort(collect_list(value)) AS new_values"), F.expr("sum(n) AS txn_count"),
        F.expr("sum(s) AS total"))
    return per_account.selectExpr("account_id", *metric_columns_sql(
        {"rule_code": q(rule.rule_code), "txn_count": "txn_count", "total": "total", "new_values": "new_values"}))


def scope_sql(rules: Sequence[Rule], as_of_sql: str) -> str:
    """Per-rule account conditions applied after the account join."""
    conds = {}
    for r in rules:
        parts = ["true"]
        if r.product_types:
            parts.append("product_type IN (" + ", ".join(q(p) for p in r.product_types) + ")")
        if r.template == "DORMANT_REACTIVATION":
            parts.append(f"open_date < date_sub({as_of_sql}, {r.int_param('dormant_days')})")
        conds[r.rule_code] = " AND ".join(parts)
    return case_by_rule(conds, "false")


def detect(txn: DataFrame, account: DataFrame, rules: Sequence[Rule], as_of: dt.date,
           cash: Iterable[str], activity: DataFrame | None = None) -> DataFrame:
    """Hits of all given rules on the as-of day, one row per (rule, account).
    With the calendar of active days, quiet accounts are found without
    reading the history before the rules' windows.

    Columns: rule_code, account_id, customer_id, product_type and the metric
    columns of METRIC_NAMES (null where a template does not define them),
    with last_activity in place of last_recent.
    """
    cash = tuple(cash)
    parts: list[DataFrame] = []
    family = [r for r in rules if r.template in AGG_FAMILY or r.template in ADDED]
    if family:
        parts.append(_AggFamily(family, as_of, cash).hits(txn))
    dormant = [r for r in rules if r.template == "DORMANT_REACTIVATION"]
    if dormant:
        parts.append(_dormant_hits(txn, dormant, as_of, cash, activity))
    seq = [r for r in rules if r.template == "SEQUENCE"]
    if seq:
        parts.append(_sequence_hits(txn, seq, as_of, cash))
    for r in rules:
        if r.template == "NEW_ATTRIBUTE":
            parts.append(_new_attribute_hits(txn, r, as_of, cash))
    if not parts:
        schema = ", ".join(["account_id STRING"] + [f"{n} {t}" for n, t in METRIC_FIELDS if n != "hit"])
        parts.append(txn.sparkSession.createDataFrame([], schema))
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)
    accounts = account.selectExpr("account_id", "primary_customer_id AS customer_id", "product_type", "open_date")
    names = [n for n in METRIC_NAMES if n not in ("rule_code", "last_recent")]
    return (hits.join(accounts, "account_id").where(F.expr(scope_sql(rules, q(as_of))))
            .selectExpr("rule_code", "account_id", "customer_id", "product_type", *names,
                        "CAST(last_recent AS DATE) AS last_activity"))


def evidence_links(txn: DataFrame, hits: DataFrame, rules: Sequence[Rule], as_of: dt.date,
                   cash: Iterable[str], cap: int = 200) -> DataFrame:
    """Evidence rows of each hit (rule_code, account_id), at most ``cap`` per
    hit, the first by (transaction_id, posting_date).

    The cap is a per-group top-N: Spark applies it inside each map task
    before the shuffle (WindowGroupLimit), so a busy account never ships more
    than ``cap`` rows per task.
    """
    cash = tuple(cash)
    d = q(as_of)
    tags = []
    for r in rules:
        if r.template == "NEW_ATTRIBUTE":
            continue
        if r.template == "AGGREGATE" or r.template in ADDED:
            e = f"{filter_sql(r.filter(), cash)} AND posting_date >= {q(_days(as_of, r.lookback_days()))}"
        elif r.template == "FLOW_THROUGH":
            e = (f"({filter_sql(r.filter('in'), cash)} OR {filter_sql(r.filter('out'), cash)}) "
                 f"AND posting_date >= {q(_days(as_of, r.int_param('window_days') - 1))}")
        elif r.template == "SEQUENCE":
            e = (f"({filter_sql(r.filter('then'), cash)} AND posting_date = {d}) OR "
                 f"({filter_sql(r.filter('first'), cash)} AND "
                 f"posting_date >= {q(_days(as_of, r.int_param('within_days')))})")
        else:
            e = f"{filter_sql(r.filter(), cash)} AND posting_date = {d}"
        tags.append(f"CASE WHEN {e} THEN {q(r.rule_code)} END")
    keep = ["rule_code", "account_id", "transaction_id", "posting_date"]
    parts = []
    plain = [r for r in rules if r.template != "NEW_ATTRIBUTE"]
    if plain:
        one_day = ("DORMANT_REACTIVATION", "BASELINE_DEVIATION")  # whose evidence lies on the as-of day alone
        start = _days(as_of, max(0 if r.template in one_day else r.lookback_days() for r in plain))
        parts.append(txn.where(F.expr(f"posting_date >= {q(start)} AND posting_date <= {d}"))
                     .select("account_id", "transaction_id", "posting_date",
                             F.expr(f"explode(array_compact(array({', '.join(tags)}))) AS rule_code"))
                     .select(*keep))
    for r in rules:
        if r.template == "NEW_ATTRIBUTE":
            parts.append(new_attribute_rows(txn, r, as_of, cash).select(*keep))
    if not parts:
        return txn.sparkSession.createDataFrame(
            [], "rule_code string, account_id string, transaction_id string, posting_date date")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    linked = rows.join(hits.select("rule_code", "account_id").distinct(), ["rule_code", "account_id"], "left_semi")
    order = Window.partitionBy("rule_code", "account_id").orderBy("transaction_id", "posting_date")
    return (linked.withColumn("rank", F.row_number().over(order))
            .where(f"rank <= {int(cap)}").drop("rank"))
