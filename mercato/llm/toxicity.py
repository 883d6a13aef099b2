"""Tell toxic texts from ordinary ones by two class-conditional Kneser-Ney models.

Each class has a word model over labelled texts. As Kneser-Ney smoothing asks,
a word counts by how many different texts it appears in, not by how often; a fixed
discount is taken off each count, and what it frees goes to a backoff model that
both classes share. An expression that is rare in both classes so has about the
same likelihood in either and says nothing.

A text is as toxic as its most toxic passage: the two log-likelihoods are compared
over every run of ``PASSAGE`` words, divided by that length, so a long text is
judged like a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE = 3
DISCOUNT = 4.0
# Labelled texts that the models learn from; bounds their vocabulary too.
MAX_LABELLED = 20_000
_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of words, that of all rare words, and the logistic curve over passages."""

    ratios: dict[str, float]
    rare: float
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, text: str | None) -> float:
        """The largest mean log-likelihood ratio of a passage of the text."""
        get, rare = self.ratios.get, self.rare
        values = np.array([get(w, rare) for w in _words(text)])
        if len(values) <= PASSAGE:
            return float(values.sum()) / PASSAGE
        total = np.concatenate([[0.0], np.cumsum(values)])
        return float((total[PASSAGE:] - total[:-PASSAGE]).max()) / PASSAGE

    def probability(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.shift, -30, 30))))


def likelihood_ratios(words: list[str], toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """Fit both class models to the number of texts of each class that have each word."""
    shared = (toxic + ordinary + 1.0) / (toxic + ordinary + 1.0).sum()
    likelihoods, freed = [], []
    for counts in (toxic, ordinary):
        total = max(counts.sum(), 1.0)
        freed.append((np.minimum(counts, DISCOUNT).sum() + 1.0) / (total + 1.0))
        likelihoods.append(np.maximum(counts - DISCOUNT, 0) / total + freed[-1] * shared)
    rare = float(np.log(freed[0] / freed[1]))
    ratios = np.log(likelihoods[0] / likelihoods[1])
    known = np.maximum(toxic, ordinary) > DISCOUNT
    return ToxicityModel({w: float(r) for w, r, k in zip(words, ratios, known) if k}, rare)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic regression on one feature, lightly regularised, by Newton's method."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    weights, penalty = np.zeros(2), np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - toxic) + penalty @ weights
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, gradient)
        weights = weights - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def _texts_with_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word once per text, by class."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for word in set(_words(text)):
                counts.setdefault(word, [0, 0])[0 if toxic else 1] += 1
        yield pa.RecordBatch.from_arrays([
            pa.array(list(counts), pa.string()), pa.array([c[0] for c in counts.values()], pa.int64()),
            pa.array([c[1] for c in counts.values()], pa.int64())], ["word", "toxic", "ordinary"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from labelled documents whose row in ``labels`` fulfils ``training``.

    Both tables have the id under ``doc_id``. Of more than ``max_labelled`` rows,
    those with the lowest hash of the id are taken. A fifth of them fits the logistic
    curve, the others the word models. Null labels are left out. Without any
    labelled text the model gives every text the probability 0.5.
    """
    order = F.xxhash64(F.col(doc_id), F.lit("toxicity"))
    chosen = (labels.where(training & F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("_toxic"), order.alias("_order"))
              .dropDuplicates(["_id"]).orderBy("_order", "_id").limit(max_labelled))
    # At most max_labelled pairs of id and flag, so the broadcast is bounded.
    known = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    calibrates = F.pmod("_order", F.lit(5)) == 0
    counted = (known.where(~calibrates).select("_text", "_toxic")
               .mapInArrow(_texts_with_word, "word string, toxic bigint, ordinary bigint")
               .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    # Words too rare to count for either class enter the totals as one row for each pair of counts.
    rare = F.greatest("toxic", "ordinary") <= DISCOUNT
    table = (counted.groupBy(F.when(~rare, F.col("word")).alias("word"), "toxic", "ordinary")
             .agg(F.count(F.lit(1)).alias("words")).toArrow())
    words, toxic, ordinary, repeat = (table.column(i) for i in range(4))
    repeat = repeat.to_numpy()
    index = np.repeat(np.arange(len(repeat)), repeat)
    names = words.to_pylist()
    model = likelihood_ratios([names[i] or "" for i in index], toxic.to_numpy().astype(float)[index],
                              ordinary.to_numpy().astype(float)[index])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.evidence(t) for t in texts.to_pylist()], pa.float64())

    curve = known.where(calibrates).select(evidence("_text").alias("evidence"), "_toxic").toArrow()
    if curve.num_rows:
        model.slope, model.shift = fit_curve(curve.column(0).to_numpy(),
                                             curve.column(1).to_numpy().astype(float))
    return model


def toxic_probability(model: ToxicityModel, docs: DataFrame, text: str = "text") -> Column:
    """A column of ``docs``: the probability that each text is toxic. Null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.probability(t) for t in texts.to_pylist()], pa.float64())

    return probability(F.col(text))
