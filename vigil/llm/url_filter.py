"""URL filtering by many pattern rules, each indexed by one literal token.

A rule names a host and a path prefix (``*`` in the path stands for anything)
and fits that host and its subdomains.  Whatever URL a rule fits has all
complete tokens of the rule, so the rule is filed under the one that is
rarest in the given URLs.  The tokens of a URL fetch the few rules that could
fit, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import ascii_lower

#: Rule lists up to this length are copied to every executor; longer ones are
#: joined by a shuffle.
MAX_RULES = 200_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def pattern(self) -> str:
        """Regular expression over host and path written together."""
        path = ".*".join(re.escape(part) for part in self.path.split("*"))
        return rf"(?s)^([^/]*\.)?{re.escape(self.host.lower())}{path}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that are complete in every URL the rule fits; the empty
        token, which every URL has, if there is none."""
        sure = re.findall(r"(?:^|(?<=[^A-Za-z0-9*]))[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.host.lower() + self.path)
        return sorted(set(sure)) or [""]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url",
               default: str = "allow", copied: int = MAX_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (host and path prefix) and
    ``verdict`` for every row of ``pages``.

    The longest fitting rule wins; of two equal ones, block.  No fitting rule,
    a null URL or one without ``://`` gives a null rule and the default.
    ``copied`` is the longest rule list that is copied to the executors.
    """
    def bounded(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if len(rules) <= copied else df.hint("shuffle_merge")

    spark = pages.sparkSession
    listed = [(i, r.verdict, r.host.lower() + r.path, r.pattern, r.tokens) for i, r in enumerate(rules)]
    table = spark.createDataFrame(listed, "id int, verdict string, rule string, pattern string, tokens array<string>")
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    # The same host and path are judged once, however many pages have them.
    places = parsed.select("host", "path").distinct()
    words = F.array_append(F.filter(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"), lambda t: t != ""), F.lit(""))
    tokens = places.select("host", "path", F.explode(F.array_distinct(words)).alias("token"))
    literals = table.select("id", F.explode("tokens").alias("token"))
    seen = (tokens.join(bounded(literals.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("seen")))
    index = (literals.join(seen, "token", "left").groupBy("id")
             .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "token"))["token"].alias("token"))
             .join(table.drop("tokens"), "id"))
    fits = tokens.join(bounded(index), "token").filter(F.rlike(F.concat("host", "path"), F.col("pattern")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("length"), F.col("verdict").alias("verdict"), F.col("rule").alias("rule"))).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
