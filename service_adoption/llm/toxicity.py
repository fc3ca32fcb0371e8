"""Toxic documents found by multiple-instance learning: labels are per document, the fault is in a sentence.

A sentence's score is the logistic of its words' weights, and a document is toxic if any sentence
is: the scores are combined by a noisy-or, ``1 - (1 - leak) * product(1 - score)``. Training on document
labels through this combination teaches the words that make single sentences toxic, so the sentences at
fault can be pointed out although none was ever labelled. A word counts by itself and by its
beginnings, so forms of a toxic stem that were never seen are recognised too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from service_adoption.llm.common import read_table

THRESHOLD = 0.3
#: Marks that end a sentence become line breaks, and all ASCII but letters becomes blank.
PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 10 if chr(c) in ".!?\n" else 32 for c in range(256))
#: Lengths of the word beginnings that count as features.
BEGINNINGS = range(3, 9)
#: Words whose weights a process remembers before it starts anew.
REMEMBERED = 500_000


def sentences(text: str | None) -> list[bytes]:
    """The text's sentences in lower case and UTF-8, as long as they are in the text, with blanks between words."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.encode("utf-8", "replace").translate(PLAIN).split(b"\n")


def word_features(data: bytes) -> list[str]:
    """The word itself and, marked by a hyphen, its beginnings."""
    word = data.decode("utf-8", "replace")
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n <= len(word))]


class ByWord(dict):
    """What ``make`` gives for a word, kept for the next time; ``renew`` starts anew when too many are held."""

    def __init__(self, make: Callable[[bytes], object]):
        super().__init__()
        self.make = make

    def __missing__(self, word: bytes) -> object:
        value = self[word] = self.make(word)
        return value

    def renew(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


@dataclass
class SentenceModel:
    """Weights of features, the score that a sentence starts from, and the share of toxic texts without a toxic sentence."""

    weights: dict[str, float] = field(default_factory=dict)
    start: float = -4.0
    leak: float = 0.01

    def __post_init__(self) -> None:
        self.by_word = ByWord(lambda word: sum(self.weights.get(f, 0.0) for f in word_features(word)))

    def score(self, text: str | None, locate: float = THRESHOLD) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score, and (start, length, score) in characters of each sentence at or above ``locate``.

        Sentences are looked at only where a word has a weight; all others count as harmless.
        """
        self.by_word.renew()
        found_in = sentences(text)
        telling = {w: v for w in set(b" ".join(found_in).split()) if (v := self.by_word[w])}
        clean, found, start = 1 - self.leak, [], 0
        for sentence in found_in if telling else []:
            own = telling.keys() & sentence.split()
            if own:
                score = 1 / (1 + math.exp(-max(min(self.start + sum(telling[w] for w in own), 30), -30)))
                clean *= 1 - score
                if score >= locate:
                    found.append((start, len(sentence.decode()), score))
            start += len(sentence.decode()) + 1
        return 1 - clean, found


def _telling_features(rows: DataFrame, most: int) -> list[str]:
    """The features whose words occur in toxic documents far more or less often than others, in standard errors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tally[label].update(set(b" ".join(sentences(text)).split()))
        seen = list(tally[0].keys() | tally[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array([w.decode("utf-8", "replace") for w in seen], pa.string()),
                                          *(pa.array([t[w] for w in seen], pa.int64()) for t in tally)], ["word", "harmless", "toxic"])

    sums = F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    beginnings = [F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("-"))) for n in BEGINNINGS]
    tallies = (rows.select("text", "label").mapInArrow(run, "word string, harmless long, toxic long").groupBy("word").agg(*sums)
               .select(F.explode(F.array_compact(F.array(F.lit(""), F.col("word"), *beginnings))).alias("feature"), "harmless", "toxic")
               .groupBy("feature").agg(*sums).checkpoint())
    whole = tallies.where("feature = ''").first()
    if whole is None or not whole.toxic or not whole.harmless:
        return []
    share = whole.toxic / (whole.toxic + whole.harmless)
    held = F.col("toxic") + F.col("harmless")
    distance = F.abs(F.col("toxic") - held * share) / F.sqrt(held * share * (1 - share))
    telling = tallies.where((F.col("feature") != "") & (held > 2) & (distance > 4)).orderBy(distance.desc(), "feature").limit(most)
    return [r.feature for r in telling.select("feature").collect()]


def _bags(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per document its label and, for each sentence with any of ``features``, their numbers; -1 ends a sentence."""
    number = {f: i for i, f in enumerate(features)}

    def bag(text: str | None, by_word: ByWord) -> list[int]:
        found_in, out = sentences(text), []
        telling = {w: ids for w in set(b" ".join(found_in).split()) if (ids := by_word[w])}
        for sentence in found_in if telling else []:
            own = telling.keys() & sentence.split()
            out += [*chain(*map(telling.__getitem__, sorted(own))), -1] if own else []
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = ByWord(lambda word: [number[f] for f in word_features(word) if f in number])
        for batch in batches:
            by_word.renew()
            found = [bag(text, by_word) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "label", "bag"])

    return rows.select("text", F.col("doc_id").cast("long"), "label").mapInArrow(run, "doc_id long, label int, bag array<int>")


def fit(bags: list[np.ndarray], labels: np.ndarray, features: list[str], steps: int = 200, rate: float = 0.15,
        ridge: float = 0.002) -> SentenceModel:
    """Follows the gradient of the noisy-or's likelihood, with a step size for each weight (Adam)."""
    if not features or len(np.unique(labels)) < 2:
        return SentenceModel(leak=float((labels.sum() + 0.01) / (len(labels) + 1)))
    stream = np.concatenate([*bags, np.empty(0, np.int32)])
    ends = stream < 0
    sentence_of = (np.cumsum(ends) - ends)[~ends]
    used = stream[~ends]
    doc_of = np.repeat(np.arange(len(bags)), [int((b < 0).sum()) for b in bags])
    # The last two parameters are the start of a sentence's score and the leak, both as log-odds.
    values = np.zeros(len(features) + 2)
    values[-2:] = -3.0, -4.0
    first, second = np.zeros_like(values), np.zeros_like(values)
    toxic = labels > 0
    for step in range(1, steps + 1):
        odds = values[-2] + np.bincount(sentence_of, values[used], len(doc_of))
        # softplus(z) is the negative logarithm of the chance that a sentence is harmless.
        harm = np.bincount(doc_of, np.logaddexp(0, odds), len(bags)) + np.logaddexp(0, values[-1])
        pull = np.where(toxic, -1 / np.expm1(np.maximum(harm, 1e-9)), 1.0)
        slope = pull[doc_of] / (1 + np.exp(-odds))
        gradient = np.concatenate([np.bincount(used, slope[sentence_of], len(features)),
                                   [slope.sum(), pull.sum() / (1 + np.exp(-values[-1]))]]) / len(bags)
        gradient[:-2] += ridge * values[:-2] / len(features) ** 0.5
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        values -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = {f: round(float(v), 4) for f, v in zip(features, values) if abs(v) > 0.1}
    return SentenceModel(weights, float(values[-2]), float(1 / (1 + np.exp(-values[-1]))))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000, most_features: int = 500) -> SentenceModel:
    """Fits the model on at most ``most`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1). Null labels, documents with both labels and documents that repeat a
    doc_id are left out. Spark counts the features and cuts the documents down to the telling ones
    (at most ``most_features``); only those are gathered for the fit.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.min("toxic").alias("label"), F.max("toxic").alias("other")).where("label = other")
              .select("doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    single = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("doc_id")
    rows = found.join(F.broadcast(single), "doc_id").checkpoint()
    features = _telling_features(rows, most_features)
    bags = _bags(rows, features).orderBy("doc_id").toPandas()
    return fit([np.array(b, np.int32) for b in bags["bag"]], bags["label"].to_numpy(float), features)


def score_documents(docs: DataFrame, model: SentenceModel, locate: float = THRESHOLD) -> DataFrame:
    """doc_id, toxicity (0 to 1) and toxic_sentences of every row of ``docs``.

    A toxic sentence has its start and length in characters, and its own score, which is at least
    ``locate``. Null, empty and wordless texts have the model's lowest score and no such sentence. Rows that repeat
    a doc_id, or have none, are scored each. Other columns are not read.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = zip(*[model.score(text, locate) for text in batch.column(1).to_pylist()]) if batch.num_rows else ((), ())
            spans = [[dict(zip(("start", "length", "score"), s)) for s in own] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             ["doc_id", "toxicity", "toxic_sentences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, toxicity double, toxic_sentences array<struct<start: int, length: int, score: double>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and toxic sentences, by a model that never saw the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_sentences")
