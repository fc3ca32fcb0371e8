"""Quality classifier: a generalised additive model with pairwise interactions over text statistics.

Every statistic is cut into bins and has one lookup table with a value per bin; a few pairs of
statistics have small two-way tables as well. Boosting visits the tables in turn and adds the
leaves of a shallow tree to the one at hand, so each table learns only what the others leave over.
A score is the logistic of a sum of table values, and each table can be read or plotted alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.llm.common import free_names, read_table, same_columns

FEATURES = ["log_words", "word_bytes", "capitals", "digits", "marks", "stops", "exclamations", "non_ascii",
            "different_words", "top_word", "repeated_neighbours", "short_words", "repeated_lines", "line_words"]
THRESHOLD = 0.7


def text_features(text: str | None) -> list[float]:
    """The statistics named in FEATURES over the whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, found, lines = max(len(data), 1), data.split(), data.split(b"\n")
    tally, words = Counter(found), max(len(found), 1)
    capitals, stops = count[65:91].sum(), count[44] + count[46]
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum() - stops
    return [np.log1p(len(found)), sum(map(len, found)) / words, capitals / (capitals + count[97:123].sum() + 1),
            count[48:58].sum() / size, marks / size, stops / words, count[33] / words, count[128:].sum() / size,
            len(tally) / words, max(tally.values(), default=0) / words, sum(map(eq, found, found[1:])) / words,
            sum(n for w, n in tally.items() if len(w) < 4) / words, 1 - len(set(lines)) / len(lines), words / len(lines)]


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return -g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value per bin of a tree that splits the ordered bins by their gradient sums."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best pair of cuts, one on each axis of a two-way table."""
    sum_g, sum_h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    n, m = g.shape
    rows, columns = np.meshgrid(np.arange(1, n), np.arange(1, m), indexing="ij")
    corners = []
    for s in (sum_g, sum_h):
        upper, left, both, total = s[rows, m], s[n, columns], s[rows, columns], s[n, m]
        corners.append(np.stack([both, upper - both, left - both, total - upper - left + both]))
    gain = _gain(*corners).sum(0) - _gain(sum_g[n, m], sum_h[n, m])
    values = np.zeros_like(g)
    if not gain.size or gain.max() <= 0:
        return 0.0, values
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = _leaf(corners[0][:, i, j], corners[1][:, i, j])
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaf
    return float(gain.max()), values


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per chosen pair of features, summed into a log-odds score."""

    intercept: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for column, cuts, table in zip(x.T, self.cuts, self.tables):
            total += table[np.searchsorted(cuts, column)]
        coarse = [np.searchsorted(cuts, column) for column, cuts in zip(x.T, self.coarse_cuts)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.15) -> AdditiveModel:
    """Boosts one table after another. Without both classes the model is the class's constant."""
    odds = (y.sum() + 1) / (len(y) - y.sum() + (0.001 if y.all() else 1))
    model = AdditiveModel(float(np.log(odds)))
    if len(np.unique(y)) < 2:
        return model
    model.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
    model.coarse_cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 9)[1:-1])) for c in x.T]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    bins = [np.searchsorted(c, v) for c, v in zip(model.cuts, x.T)]
    coarse = [np.searchsorted(c, v) for c, v in zip(model.coarse_cuts, x.T)]
    total = np.full(len(y), model.intercept)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, p - y, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for cells, table in zip(bins, model.tables):
            step = rate * _tree(*slopes(cells, len(table)), depth=2)
            table += step
            total += step[cells]

    shapes = {(a, b): (len(model.coarse_cuts[a]) + 1, len(model.coarse_cuts[b]) + 1)
              for a, b in combinations(range(x.shape[1]), 2)}

    def best(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = shapes[pair]
        cells = coarse[pair[0]] * shape[1] + coarse[pair[1]]
        return _quadrants(*(s.reshape(shape) for s in slopes(cells, shape[0] * shape[1])))

    strongest = sorted(shapes, key=lambda pair: -best(pair)[0])[:pairs]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in strongest}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            step = rate * best((a, b))[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and an array of the text's statistics, for every row."""
    kept = docs.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.float64()))],
                                             [*keep, "features"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "features array<double>"])
    return docs.select("text", *keep).mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> AdditiveModel:
    """Fits the model on at most ``most`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1). Null labels and documents with both labels are left out.
    """
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
              .select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    found = features(rows, "label", "doc_id").orderBy("doc_id").toPandas()
    x = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, found["label"].to_numpy(float))


def score_documents(docs: DataFrame, model: AdditiveModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``name``: 0 to 1, higher is better. Null and empty texts are scored too."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.array([text_features(t) for t in batch], float).reshape(-1, len(FEATURES))))

    return docs.withColumn(name, score("text"))


def reject_poor_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, columns unchanged.

    Null and empty texts are judged like any other, repeated rows each, and no rows give no rows.
    """
    name, = free_names(docs, "quality_score")
    return same_columns(score_documents(docs, train(docs, labels), name).where(F.col(name) >= threshold), docs)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a model that never saw the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return (score_documents(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted")))
