"""Exact token counts of whole texts with a SentencePiece model.

Two passes over the texts and no shuffle of words.  The first keeps a bounded summary of
frequent words per task and merges the summaries in a tree; every word that makes up more
than 1/k of the corpus is in the result.  Their token counts are broadcast as a table of at
most k entries.  The second pass looks each word up there, then in the worker's own memory,
and asks the model only for words it meets for the first time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import read_bytes, tokenizer_path
from panelkit.sources import Tables

SPACE_MARK = "▁"
SPACED = re.compile(r" +[^ ]*")


def split_words(text: str) -> list[str]:
    """Words with the spaces before them, less one: the unit that the model splits alone."""
    if text[0] == " " or "  " in text:
        return [word[1:] for word in SPACED.findall(" " + text)]
    return text.split(" ")


def keep_frequent(counts: Counter, size: int) -> Counter:
    """Reduce a frequency summary to ``size`` words by taking the next word's count off all."""
    if len(counts) <= size:
        return counts
    ranked = counts.most_common(size + 1)
    least = ranked[-1][1]
    return Counter({word: n - least for word, n in ranked if n > least})


def frequent_words(docs: DataFrame, text: str, size: int) -> list[str]:
    """At most ``size`` words of the whole corpus, holding all that exceed 1/size of it."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    counts.update(split_words(value))
                    if len(counts) > 16 * size:
                        counts = keep_frequent(counts, size)
        counts = keep_frequent(counts, size)
        yield pa.RecordBatch.from_pydict({"words": [list(counts)], "counts": [list(counts.values())]}, schema=summary)

    summary = pa.schema([("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
    parts = docs.select(F.col(text)).mapInArrow(summarise, "words array<string>, counts array<bigint>")
    merged = parts.rdd.map(lambda row: Counter(dict(zip(row.words, row.counts)))).treeAggregate(
        Counter(), lambda a, b: keep_frequent(a + b, size), lambda a, b: keep_frequent(a + b, size)
    )
    return sorted(merged)


class WordLengths(dict):
    """Token counts of words: the broadcast table first, then what this worker has met."""

    def __init__(self, frequent: dict[str, int], model_file: bytes, limit: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self.model = SentencePieceProcessor(model_proto=model_file)
        self.met: dict[str, int] = {}
        self.limit = limit
        # A space at the end of a text stands alone.
        self[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def __missing__(self, word: str) -> int:
        length = self.met.get(word)
        if length is None:
            if len(self.met) >= self.limit:
                self.met.clear()
            length = self.met[word] = len(self.model.encode(word))
        return length

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if SPACE_MARK in text:  # the model can't tell this character from a space
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, split_words(text)))


def token_counts(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text", frequent: int = 16_384) -> DataFrame:
    """Tokens of every text: (doc_id, n_bytes, n_tokens), one row per input row.

    The model must split texts at spaces and keep them as marks (no piece holds a mark after
    another character).  Null and empty texts have 0 bytes and tokens; repeated rows and
    null ids are counted like any other row; other columns are ignored.  ``frequent`` bounds
    the broadcast table and affects speed only.
    """
    from sentencepiece import SentencePieceProcessor

    model_file = read_bytes(model_path)
    model = SentencePieceProcessor(model_proto=model_file)
    words = frequent_words(docs, text, frequent)
    lengths = {word: len(ids) for word, ids in zip(words, model.encode(words, num_threads=1))}
    shared = docs.sparkSession.sparkContext.broadcast((lengths, model_file))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordLengths(*shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n_tokens = pa.array([known.count(value) for value in texts], pa.int64())
            n_bytes = pa.array([len(value.encode()) if value else 0 for value in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts(Tables(spark, folder).documents, tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
