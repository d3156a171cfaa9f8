"""A quality classifier: ridge scores on random Fourier features of document statistics.

Every document is measured once (length, repetition, letter case, symbols and the like).  Random
Fourier features approximate a Gaussian kernel on these measurements; each partition sums its share
of the normal equations, the sums are added up in Spark, and only the finished equations reach the
driver.  An isotonic curve turns ridge scores into the share of good documents at that score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from .labelled import isotonic, label_rows, score_counts

SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")
STATISTICS = ("log_chars", "log_words", "word_chars", "capitals", "digits", "symbols", "stops",
              "distinct_words", "top_word", "same_as_last", "distinct_lines", "line_words")


def text_statistics(text: str | None) -> list[float]:
    """The numbers in ``STATISTICS`` for one whole text; a null text counts as empty."""
    text = text or ""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / n,
            sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n,
            len(SYMBOLS.findall(text)) / size, (text.count(".") + text.count(",")) / n,
            # The number of different words grows more slowly than the text, as its power 0.8 or so.
            len(counts) / n ** 0.8, max(counts.values(), default=0) / n,
            sum(map(str.__eq__, words, words[1:])) / n,
            len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1))]


@pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_column(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts], dtype=object)


@dataclass
class FourierRidge:
    """Random Fourier features of standardised statistics, with ridge weights on them."""

    centre: np.ndarray
    scale: np.ndarray
    features: int = 200
    width: float = 4.0
    seed: int = 7
    weights: np.ndarray | None = None

    def expand(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        frequencies = rng.normal(scale=1 / self.width, size=(x.shape[1], self.features))
        phases = rng.uniform(0, 2 * np.pi, self.features)
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / self.features) * np.cos(z @ frequencies + phases)
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights


def normal_equations(rows: DataFrame, model: FourierRidge) -> np.ndarray:
    """[Z'Z | Z'y] over all ``rows`` (x, y), summed per partition and then in Spark by matrix row."""

    def partial(batches):
        total = 0
        for b in batches:
            z = model.expand(np.stack(b.x))
            total = total + z.T @ np.column_stack([z, b.y])
        if not isinstance(total, int):
            yield pd.DataFrame({"i": range(len(total)), "v": list(total)})

    def added(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": [key[0]], "v": [np.sum(np.stack(part.v), axis=0)]})

    schema = "i int, v array<double>"
    sums = rows.mapInPandas(partial, schema).groupBy("i").applyInPandas(added, schema)
    return np.array([r.v for r in sums.orderBy("i").collect()])


def fit_quality(labelled: DataFrame, ridge: float = 1e-3):
    """Fits on rows (x: statistics, y: 1 for good); returns statistics -> score between 0 and 1.

    Without rows of both classes every score is the share of good rows (one half if there are none).
    """
    width = len(STATISTICS)
    moments = labelled.agg(F.count("*"), F.avg("y"), *[F.avg(F.col("x")[i]) for i in range(width)],
                           *[F.stddev_pop(F.col("x")[i]) for i in range(width)]).first()
    rows, rate = moments[0], moments[1]
    if not rows or rate in (0, 1):
        share = 0.5 if not rows else rate
        return lambda x: np.full(len(x), share)
    model = FourierRidge(np.array(moments[2:2 + width]), np.maximum(moments[2 + width:], 1e-6))
    sums = normal_equations(labelled, model)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * rows * np.eye(len(sums)), sums[:, -1])

    @pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(x)) if len(x) else [], dtype=float)

    centres, rates = isotonic(*score_counts(labelled.select("y", raw("x").alias("raw")), "raw", "y", -0.5, 1.5))
    return lambda x: np.interp(model.raw(x), centres, rates)


def quality_model(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                  label: str = "quality"):
    """A function from a text column to a score column: the scores of :func:`quality_scores`.

    Fitting measures the labelled rows once, and texts can be scored where they are read.
    """
    seen = (docs.where(learn).select(key, statistics_column(text).alias("x")).join(label_rows(labels, key, label), key)
            .select("x", "y").checkpoint())
    model = fit_quality(seen)

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model(np.array([text_statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return scored


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                   label: str = "quality", score: str = "score", keep: Sequence[str] = ()) -> DataFrame:
    """(key, columns to ``keep``, score) for every document; higher means that label 1 is likelier.

    ``learn`` says by its key which labelled documents the model may learn from.  Null and empty
    texts are scored by their statistics like any other text.  Repeated rows get one score each.
    """
    measured = docs.select(key, *keep, statistics_column(text).alias("x")).checkpoint()
    model = fit_quality(measured.where(learn).join(label_rows(labels, key, label), key).select("x", "y"))

    @pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(model(np.stack(x)) if len(x) else [], dtype=float)

    return measured.select(key, *keep, scored("x").alias(score))
