"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary naive Bayes
classifier on byte n-grams per position predicts that bit; the language whose
codeword has the least logistic loss against all predictions wins, and a text
whose best two languages are close is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.ngrams import hashed

BITS, ORDERS = 16, (1, 2, 3)
LETTER = regex.compile(r"\p{L}")
#: Margins are means over n-grams; this brings them to the scale of log-odds.
SHARPNESS = 12.0


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language.  Up to seven languages get every
    split into two groups once; more get 10 log2(n) random balanced splits."""
    if n <= 7:
        splits = np.arange(1, max(2 ** (n - 1), 2))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(n)
    half = np.where(np.arange(n) % 2, 1.0, -1.0)
    return np.stack([rng.permutation(half) for _ in range(int(10 * np.log2(n)))], axis=1)


def _counts(text: str) -> np.ndarray:
    total = np.zeros(1 << BITS)
    for grams in hashed(text.lower().encode("utf-8", "replace"), ORDERS, BITS):
        total += np.bincount(grams, minlength=1 << BITS)
    return total


@dataclass
class LanguageModel:
    """Codewords per language, and per n-gram the log-odds of every bit."""

    languages: list[str]
    codes: np.ndarray
    odds: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the two best languages are close."""
        if not self.languages or not text or not LETTER.search(text):
            return "und", 0.0, False
        total, n = np.zeros(self.codes.shape[1]), 0
        for grams in hashed(text.lower().encode("utf-8", "replace"), ORDERS, BITS):
            total, n = total + self.odds[grams].sum(axis=0, dtype="float64"), n + len(grams)
        loss = np.logaddexp(0, -self.codes * (SHARPNESS * total / max(n, 1))).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(len(share) > 1 and np.sort(share)[-2] > 0.5 * share[best])


def train_languages(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learns from the whole texts of at most ``per_language`` rows (doc_id,
    text, lang) of each language, picked by a hash of their id.  The n-grams
    are counted on the executors; one row of counts per task and language
    reaches the driver.  Rows without a language are left out."""
    known = docs.filter("lang IS NOT NULL")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= per_language)
              .select("doc_id").distinct())
    picked = (known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
              .select("lang", F.coalesce("text", F.lit("")).alias("text")).repartition(8))

    def count(batches):
        totals = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                totals[lang] = totals.get(lang, 0) + _counts(text.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(
            [v.tolist() for v in totals.values()], pa.list_(pa.float64()))], names=["lang", "counts"])

    per_lang = {}
    for row in picked.mapInArrow(count, "lang string, counts array<double>").toArrow().to_batches():
        for lang, counts in zip(row.column("lang").to_pylist(), row.column("counts"), strict=True):
            per_lang[lang] = per_lang.get(lang, 1.0) + np.asarray(counts.values)
    names = sorted(per_lang)
    if not names:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << BITS, 0)))
    shares = np.stack([per_lang[name] / per_lang[name].sum() for name in names])
    codes = codewords(len(names))
    ones, rest = np.maximum(codes, 0), np.maximum(-codes, 0)
    odds = (np.log(shares.T @ ones / np.maximum(ones.sum(0), 1) + 1e-12)
            - np.log(shares.T @ rest / np.maximum(rest.sum(0), 1) + 1e-12))
    return LanguageModel(names, codes, odds.astype("float32"))


def identify(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """The named columns of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous`` for its whole ``text``.  A null text, one without letters, or
    a model without languages gives ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    guess = F.pandas_udf(predict, "lang string, score double, ambiguous boolean")
    found = docs.select(F.struct(*columns).alias("row"), guess("text").alias("guess"))
    return found.select("row.*", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"),
                        F.col("guess.ambiguous").alias("ambiguous"))
