"""Removal of passages that occur earlier in the corpus.

Seed and extend.  Winnowing picks anchors (runs of ANCHOR words) so that every passage of the
wanted length holds one, and picks the same ones wherever the passage occurs.  The passages in
a row that chose one anchor are its reach.  Anchors that occur once are dropped.  Where a whole
reach is an earlier one's copy it is a repeat at once; only the first of equal reaches are
compared passage by passage, which finds the ends of longer repeats.  What matches an earlier
place is merged into maximal repeats, which are cut out.  Only texts that hold a repeat are
shuffled; the others end where they are scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.marks import keep_marked
from panelkit.llm.words import BASES, run_codes, word_codes
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

ANCHOR = 8
HOT_SHARE = 1000  # what more than one in so many rows share is joined by broadcast: fewer than that many keys
PLACE_BITS = np.uint64(2**31 - 1)  # a text has fewer words than that


def window_anchors(runs: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the position of its anchor, the run with the smallest code."""
    span = window - ANCHOR + 1
    if len(runs) < span:
        return np.empty(0, np.int64)
    # Upper halves of the codes before positions: the first of equal ones is the smallest.
    best, width = runs & ~PLACE_BITS | np.arange(len(runs), dtype=np.uint64), 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    return (best & PLACE_BITS).astype(np.int64)


def passage_codes(runs: np.ndarray, window: int) -> np.ndarray:
    """A code for each window of words, from those of the runs that cover it."""
    n = len(runs) - (window - ANCHOR)
    mixed = np.zeros(n, np.uint64)
    for at in [*range(0, window - ANCHOR, ANCHOR), window - ANCHOR]:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(BASES[1]) + runs[at : at + n]
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASES[0])


def reaches(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The reaches of a text: codes of their anchors, their first windows, how many windows
    they hold, and the codes of all windows."""
    runs = run_codes(word_codes().of((text or "").encode().split()), ANCHOR)
    chosen = window_anchors(runs, window)
    if not len(chosen):
        return np.empty(0, np.uint64), chosen, chosen, np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return runs[chosen[first]], first, np.diff(first, append=len(chosen)), passage_codes(runs, window)


def repeated_words(n_words: int, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in one of the ``counts`` windows in a row that begin at ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts - 1 + window, -1)
    return np.cumsum(edges[:-1]) > 0


def later_ones(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(doc_id, start, n) of the rows that aren't the first with their ``keys``."""
    groups = rows.groupBy(keys).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times"))
    groups = reliable_checkpoint(groups.where("times > 1"))
    hot = groups.where(F.col("times") > rows.count() / HOT_SHARE)
    spread = rows.join(F.broadcast(hot), keys).unionByName(rows.join(F.broadcast(hot), keys, "left_anti").join(groups, keys))
    return spread.where(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", "n")


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row: ``kept`` is its text without the words
    of any ``window`` consecutive words that also start earlier, joined by one space.

    Earlier means a smaller id, or an earlier place in the same document; ids are whole numbers
    without repeats.  Words are runs of characters other than space, tab and line breaks.  Null
    and empty texts have none, and texts shorter than the window stay as they are.  So do rows
    with a null id, which count as earlier than none.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    named = rows.where("doc_id is not null")

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                anchors, first, counts, passages = reaches(value.as_py(), window)
                if len(first):
                    whole = np.add.reduceat(passages, first)
                    found.append((anchors.view(np.int64), whole.view(np.int64), np.full(len(first), own), first.astype(np.int32), counts.astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["anchor", "reach", "doc_id", "start", "n"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                anchors, first, counts, passages = reaches(value.as_py(), window)
                ends = pa.array(np.append(first, len(passages)).astype(np.int32))
                columns = [pa.array(anchors.view(np.int64)), pa.array(np.full(len(first), own)), pa.array(first.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, pa.array(passages.view(np.int64)))], ["anchor", "doc_id", "start", "passages"])

    found = reliable_checkpoint(named.mapInArrow(seed, "anchor bigint, reach bigint, doc_id bigint, start int, n int"))
    repeated = reliable_checkpoint(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    found = keep_marked(found, repeated, ["anchor"])
    whole = later_ones(found, ["anchor", "reach"])

    # No passage occurs twice within one reach, so only anchors with different reaches are compared.
    origins = found.groupBy("anchor", "reach").agg(F.min(F.struct("doc_id", "start")).alias("origin"))
    origins = reliable_checkpoint(origins.select("anchor", "origin.*"))
    differing = origins.groupBy("anchor").count().where("count > 1").select("anchor")
    single = reliable_checkpoint(origins.join(differing, "anchor", "left_semi").select("doc_id", "start"))
    reached = keep_marked(named, single, ["doc_id"]).mapInArrow(extend, "anchor bigint, doc_id bigint, start int, passages array<bigint>")
    reached = keep_marked(reached, single, ["doc_id", "start"]).select("anchor", "doc_id", "start", F.posexplode("passages").alias("step", "passage"))
    parts = later_ones(reliable_checkpoint(reached.select("anchor", "passage", "doc_id", (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("n"))), ["anchor", "passage"])

    again = whole.unionByName(parts).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    again = reliable_checkpoint(again)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for value, starts, counts in zip(batch.column(1), batch.column(2), batch.column(3)):
                words = (value.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    gone = repeated_words(len(words), starts.values.to_numpy(), counts.values.to_numpy(), window)
                    words = [word for word, out in zip(words, gone.tolist()) if not out]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    touched = keep_marked(rows, again, ["doc_id"]).join(again, "doc_id", "left")
    others = keep_marked(rows, again, ["doc_id"], marked=False)
    others = others.select("*", *[F.lit(None).cast("array<int>").alias(name) for name in ("starts", "counts")])
    return touched.unionByName(others).mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    cleaned = remove_repeats(Tables(spark, folder).documents)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
