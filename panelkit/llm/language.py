"""Language identification in two steps: the language family first, then the language in it.

Texts become frequencies of byte triples.  One linear support vector machine per family tells
the families apart; inside a family, one per pair of languages separates the close relatives, and
the pairs vote.  Training uses a bounded sample of labelled texts; every whole text is then judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelkit.sources import Tables

FEATURES = 4096
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
CHUNK = 1 << 20


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of byte triples, dealt into a fixed number of slots."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, CHUNK):
        part = data[start : start + CHUNK + 2].astype(np.uint32)
        triples = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def fit_machines(features: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[list[str], np.ndarray]:
    """One linear support vector machine (squared hinge loss) for each label against the rest,
    by accelerated gradient steps.  Returns the labels and a weight column for each."""
    names = sorted(set(labels))
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    y = np.where(labels[:, None] == np.array(names)[None, :], 1.0, -1.0).astype(np.float32)
    share = np.where(y > 0, 0.5 / np.maximum(1, (y > 0).sum(axis=0)), 0.5 / np.maximum(1, (y < 0).sum(axis=0))).astype(np.float32)
    weights = ahead = np.zeros((x.shape[1], len(names)), np.float32)
    step = 1.0 / (2 * 2.0 + penalty)  # rows have norm sqrt(2), and the shares sum to 1
    for turn in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (share * y * slack))
        weights, ahead = new, new + turn / (turn + 3) * (new - weights)
    return names, weights


def fit_pairs(features: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """One machine for each pair of labels, trained on their rows alone.  Returns the labels and
    a weight column for each pair, in the order of ``combinations``; the first label is positive."""
    names = sorted(set(labels))
    columns = [np.zeros((features.shape[1] + 1, 0), np.float32)]
    for pair in combinations(names, 2):
        own = np.isin(labels, pair)
        columns.append(fit_machines(features[own], labels[own])[1][:, :1])
    return names, np.hstack(columns)


class LanguageModel:
    """Family machines, and for each family the machines of its pairs of languages."""

    def __init__(self, features: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(language, language) for language in languages])
        self.families = fit_machines(features, families)
        self.languages = {family: fit_pairs(features[families == family], languages[families == family]) for family in sorted(set(families))}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        row = np.append(text_features(text), np.float32(1))
        family, sure = choose(*self.families, row)
        language, surer = vote(*self.languages[family], row)
        return language, sure * surer


def choose(names: list[str], weights: np.ndarray, row: np.ndarray) -> tuple[str, float]:
    """The label with the largest margin, and its share among all (softmax of the margins)."""
    if len(names) == 1:
        return names[0], 1.0
    margins = 4.0 * (row @ weights).astype(float)
    shares = np.exp(margins - margins.max())
    return names[int(margins.argmax())], float(shares.max() / shares.sum())


def vote(names: list[str], weights: np.ndarray, row: np.ndarray) -> tuple[str, float]:
    """The label that wins most of its pairs, on a tie the one with the larger sum of margins,
    and its share (softmax of the margins) in the pair where that is smallest."""
    margins = np.zeros((len(names), len(names)))
    margins[np.triu_indices(len(names), 1)] = 8.0 * (row @ weights)
    margins -= margins.T
    best = max(range(len(names)), key=lambda k: ((margins[k] > 0).sum(), margins[k].sum()))
    rivals = np.delete(margins[best], best)
    return names[best], float(1 / (1 + np.exp(-rivals.min()))) if len(rivals) else 1.0


def training_texts(labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 600) -> DataFrame:
    """(lang, hash, text) of ``rows_per_language`` different texts of each language, those with
    the smallest hashes, or of all if there are fewer.

    Texts that differ in case alone count as one, as their features are equal.  Null languages
    and texts without letters are left out.
    """
    usable = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.withColumn("hash", F.xxhash64(F.lower("text")))
    different = usable.select("lang", "hash").distinct()
    sizes = different.groupBy("lang").agg(F.count("*").alias("texts"))
    # A bound on the hash lets little more than the wanted number through to be ranked.
    enough = F.lit(1.3 * rows_per_language + 60) / F.col("texts")
    few = different.join(F.broadcast(sizes), "lang").where(F.col("hash") / F.lit(2.0**64) + 0.5 <= enough)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    wanted = few.withColumn("place", place).where(F.col("place") <= rows_per_language).select("lang", "hash")
    return usable.join(F.broadcast(wanted), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 600) -> LanguageModel | None:
    """Fit on at most ``rows_per_language`` different texts of each language, chosen by a hash of
    the text; null languages and texts without letters are left out.  None if nothing is left."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(value.as_py()).tobytes() for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(features, pa.binary())], ["lang", "hash", "features"])

    chosen = training_texts(labelled, text, language, rows_per_language)
    rows = chosen.mapInArrow(prepare, "lang string, hash bigint, features binary").toPandas().sort_values(["lang", "hash"])
    if rows.empty:
        return None
    return LanguageModel(np.stack([np.frombuffer(x, np.float32) for x in rows["features"]]), rows["lang"].to_numpy(str))


def predict_languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone.

    A null text, one without a letter, and every text if there is no model are ``und`` with
    score 0.  The score is the product of the two steps' certainties, from 0 to 1.
    ``doc_id`` may be of any type, such as a struct of all columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(value.as_py()) if shared.value else (UNKNOWN, 0.0) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    schema = StructType([rows.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the quarter held out from training marked."""
    docs = Tables(spark, folder).documents
    found = predict_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
