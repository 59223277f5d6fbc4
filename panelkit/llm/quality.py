"""Quality scores learned from trusted good texts and unlabelled ones.

Nobody labels the bad texts.  A linear model is fitted on a bounded sample of trusted texts and
one of unlabelled texts, in which a share of good ones (the class prior) is estimated first.  The
fit minimises the non-negative unbiased risk: what the trusted texts tell about the good share is
taken off the risk of the unlabelled ones, and steps that push that difference below zero, which
is over-fitting, are reversed.  Every whole text is then scored.

Texts are described by their shape, not their words: shares of triples of character classes,
repeated words and lengths.  So one model serves all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import Tables

# Character classes; bytes above 127 belong to letters, what is listed nowhere is class 15.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", ";:", "!?", "\"'`", "-_", "()[]{}<>", "#$%&*@", "/\\|", "+=^~"]
CLASS_OF = np.full(256, 15, np.uint16)
CLASS_OF[128:] = 0
for place, members in enumerate(CLASSES):
    CLASS_OF[[ord(member) for member in members]] = place
TRIPLES = 16**3
FEATURES = TRIPLES + 4
CHUNK = 1 << 20


def text_shape(text: str | None) -> np.ndarray:
    """Square roots of the shares of class triples, then shares of repeated and of different
    words, length and length of words.  A null text counts as empty."""
    text = text or ""
    classes = CLASS_OF[np.frombuffer(f" {text} ".encode(), np.uint8)]
    counts = np.zeros(TRIPLES)
    for start in range(0, len(classes) - 2, CHUNK):
        part = classes[start : start + CHUNK + 2]
        counts += np.bincount(part[:-2] << 8 | part[1:-1] << 4 | part[2:], minlength=TRIPLES)
    words = text.split()
    n = max(1, len(words))
    more = [np.sqrt(sum(map(eq, words, words[1:])) / n), len(set(words)) / n, min(1.0, n / 2000), min(2.0, len(text) / n / 10)]
    return np.append(np.sqrt(counts / max(1.0, counts.sum())), more).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def descend(gradient, size: int, steps: int, rate: float = 0.05) -> np.ndarray:
    """Minimise by steps scaled with running moments of the gradient."""
    weights, mean, square = (np.zeros(size, np.float32) for _ in range(3))
    for turn in range(1, steps + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - np.float32(rate) * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return weights


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray, steps: int = 200) -> float:
    """Share of good texts among the unlabelled ones.

    Scores that tell the two samples apart are fitted on one half.  On the other half, the rate
    at which unlabelled texts exceed a score, over that of trusted texts, falls to the wanted
    share where no bad text is left.  The smallest ratio counts, among scores that at least half of
    the trusted texts exceed.  It rather falls short of the share, which does the fit little harm.
    """
    x, y = trusted[::2], unlabelled[::2]

    def slope(weights: np.ndarray) -> np.ndarray:
        return sigmoid(y @ weights) @ y / len(y) - sigmoid(-(x @ weights)) @ x / len(x) + 1e-3 * weights

    weights = descend(slope, x.shape[1], steps)
    good, mixed = np.sort(trusted[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    if not len(good) or not len(mixed):
        return 0.5
    cuts = good[: len(good) // 2 + 1]
    ratio = (1 - np.searchsorted(mixed, cuts) / len(mixed)) / (1 - np.searchsorted(good, cuts) / len(good))
    return float(np.clip(ratio.min(), 0.01, 0.99))


def fit_risk(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, penalty: float = 1e-5) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk under the sigmoid loss, whose bound keeps
    an error in ``prior`` from growing."""

    def slope(weights: np.ndarray) -> np.ndarray:
        good, mixed = sigmoid(trusted @ weights), sigmoid(unlabelled @ weights)
        pull = (good * (1 - good)) @ trusted / len(good)
        # Risk of bad texts taken for good ones: that of all unlabelled texts less the good share's.
        risk = mixed.mean() - prior * good.mean()
        of_bad = (mixed * (1 - mixed)) @ unlabelled / len(mixed) - prior * pull
        return (of_bad - prior * pull if risk >= 0 else -of_bad) + penalty * weights

    return descend(slope, trusted.shape[1], steps)


def first_by_hash(ids: DataFrame, size: int) -> DataFrame:
    """``size`` ids in the order of their hashes: a sample that reruns repeat."""
    return ids.where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def fit_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", trusted_rows: int = 4000,
                unlabelled_rows: int = 8000) -> np.ndarray | None:
    """Weights of the model (the last one is added to every score), or None if no trusted id has a document.

    ``trusted`` holds ids of good documents.  At most ``trusted_rows`` of them and ``unlabelled_rows``
    of all documents are used, whatever the size of the tables; an id that is repeated counts once,
    rows without an id aren't drawn.
    """
    good = first_by_hash(trusted.select(F.col(doc_id).alias("doc_id")).distinct(), trusted_rows)
    drawn = first_by_hash(docs.select(F.col(doc_id).alias("doc_id")), unlabelled_rows)
    roles = good.select("doc_id", F.lit(True).alias("good"), F.lit(False).alias("mixed")).unionByName(drawn.select("doc_id", F.lit(False).alias("good"), F.lit(True).alias("mixed")))
    roles = roles.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("mixed").alias("mixed"))
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(roles), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [text_shape(value) for value in batch.column(1).to_pylist()]
            places = [np.flatnonzero(shape) for shape in shapes]
            columns = [batch.column(0), batch.column(2), batch.column(3), pa.array([p.astype("<i4").tobytes() for p in places], pa.binary()),
                       pa.array([shape[p].tobytes() for shape, p in zip(shapes, places)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "good", "mixed", "places", "shares"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    described = chosen.mapInArrow(describe, f"doc_id {kind}, good boolean, mixed boolean, places binary, shares binary")
    rows = described.groupBy("doc_id").agg(F.max(F.struct("good", "mixed", "places", "shares")).alias("row")).select("doc_id", "row.*").toPandas().sort_values("doc_id")
    if not rows["good"].any() or not rows["mixed"].any():
        return None
    places = [np.frombuffer(p, "<i4") for p in rows["places"]]
    used = np.unique(np.concatenate([*places, [0]]))
    shapes = np.zeros((len(rows), len(used) + 1), np.float32)
    shapes[:, -1] = 1
    for row, place, shares in zip(shapes, places, rows["shares"]):
        row[np.searchsorted(used, place)] = np.frombuffer(shares, np.float32)
    good, mixed = shapes[rows["good"].to_numpy(bool)], shapes[rows["mixed"].to_numpy(bool)]
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[[*used, FEATURES]] = fit_risk(good, mixed, estimate_prior(good, mixed))
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every row from its whole text alone; null texts are scored as empty ones.

    The score estimates the probability of a good text.  Without a model it is 0.5.
    """
    model = np.zeros(FEATURES + 1, np.float32) if weights is None else weights
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([text_shape(value.as_py()) @ model[:-1] + model[-1] for value in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(margins), pa.float64())], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and 1 if it reaches 0.3, the level that keeps doubtful texts."""
    tables = Tables(spark, folder)
    trusted = tables.labels.where((F.col("quality") == 1) & ~held_out())
    scored = score_quality(tables.documents, fit_quality(tables.documents, trusted))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
