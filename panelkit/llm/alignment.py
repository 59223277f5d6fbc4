"""Alignment of the tokens that two tokenizers make of the same texts.

Incidence matrices of tokens and bytes, held as compressed sparse rows, are multiplied: the product
links the tokens that share bytes, and where no link reaches over, a group of tokens ends.  A
product of incidences with groups links the two tokens that close a group together.  Links are
counted over all texts; how often a pair of ids is linked says how well one stands for the other.

One of two linked tokens ends with the other, so the vocabularies alone bound the number of
different links, however many texts there are.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import read_bytes, tokenizer_path
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

SPACE_MARK = "▁"
# From a space or line break behind a word up to the next such place: no token reaches over these.
STRETCH = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
# Texts are aligned together up to this size; a longer one is aligned alone.
PART_CHARACTERS = 1 << 18


# ---- sparse matrices ---------------------------------------------------------------------

class SparseRows(NamedTuple):
    """Row r holds ``values[starts[r]:starts[r + 1]]`` in the columns of the same places."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def from_entries(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
    """A matrix of ones at places that are ordered by row."""
    return SparseRows(np.append(0, np.cumsum(np.bincount(rows, minlength=n_rows))), columns, np.ones(len(rows), np.int64))


def multiply(left: SparseRows, right: SparseRows) -> SparseRows:
    """The matrix product, row by row: each entry of a left row brings in, scaled, the right row
    that its column names, and what meets in one column is summed."""
    brought = np.diff(right.starts)[left.columns]
    before = np.cumsum(brought) - brought
    places = np.arange(brought.sum()) + np.repeat(right.starts[left.columns] - before, brought)
    values = np.repeat(left.values, brought) * right.values[places]
    width = int(right.columns.max(initial=0)) + 1
    cells = np.repeat(left.rows, brought) * width + right.columns[places]
    if (np.diff(cells) < 0).any():
        order = np.argsort(cells, kind="stable")
        cells, values = cells[order], values[order]
    new = np.flatnonzero(np.diff(cells, prepend=-1))
    rows, columns = np.divmod(cells[new], width)
    return from_entries(rows, columns, len(left.starts) - 1)._replace(values=np.add.reduceat(values, new) if len(new) else values)


class Aligned(NamedTuple):
    overlaps: SparseRows  # bytes that a first and a second token share
    groups_a: np.ndarray  # group of each first token
    groups_b: np.ndarray  # group of each second token
    links: SparseRows  # first and second tokens that end together


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Aligned:
    """Align two rows of tokens over the same bytes, given the tokens' sizes in bytes."""
    n_bytes = int(sizes_a.sum())
    tokens_by_bytes = from_entries(np.repeat(np.arange(len(sizes_a)), sizes_a), np.arange(n_bytes), len(sizes_a))
    bytes_by_tokens = from_entries(np.arange(n_bytes), np.repeat(np.arange(len(sizes_b)), sizes_b), n_bytes)
    overlaps = multiply(tokens_by_bytes, bytes_by_tokens)
    # A group ends where the next overlap shares neither token with the one before.
    rows, columns = overlaps.rows, overlaps.columns
    groups = np.cumsum((np.diff(rows, prepend=-1) > 0) & (np.diff(columns, prepend=-1) > 0)) - 1
    groups_a, groups_b = np.zeros(len(sizes_a), np.int64), np.zeros(len(sizes_b), np.int64)
    groups_a[rows], groups_b[columns] = groups, groups
    last_a, last_b = (np.flatnonzero(np.diff(g, append=-1)) for g in (groups_a, groups_b))
    n_groups = len(last_b)
    closing = multiply(from_entries(last_a, groups_a[last_a], len(sizes_a)), from_entries(groups_b[last_b], last_b, n_groups))
    return Aligned(overlaps, groups_a, groups_b, closing)


# ---- the two vocabularies ----------------------------------------------------------------

def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable characters of
    Latin-1 stand for themselves, the other bytes in order for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def written_ids(size: int, mark: str) -> np.ndarray:
    """Each id as decimal text with a mark behind it, in eight bytes of which the last are zero."""
    return np.array([f"{k}{mark}" for k in range(size)], "S8").view("<u8")


class Vocabularies:
    """A byte-level tokenizer (first) and a SentencePiece model with byte fallback (second).

    The ids of stretches met lately are remembered.  When those of one generation hold ``limit``
    characters, the generation before is forgotten; results don't depend on it.
    """

    def __init__(self, tokenizer_file: bytes, model_file: bytes, limit: int = 2_000_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_buffer(tokenizer_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model_file)
        letters = byte_letters()
        names = {place: token for token, place in self.first.get_vocab(with_added_tokens=False).items()}
        self.bytes_a = [bytes(map(letters.get, names[k])) if k in names and letters.keys() >= set(names[k]) else b"" for k in range(max(names) + 1)]
        self.bytes_b = [self.piece_bytes(k) for k in range(self.second.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.space = self.second.piece_to_id(SPACE_MARK)
        self.met: dict[str, tuple[bytes, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes] | None] = {}
        self.size, self.limit = 0, limit
        self.links = self.possible_links()
        self.inner_a, self.last_a = (written_ids(len(self.bytes_a), mark) for mark in ",|")
        self.inner_b, self.last_b = (written_ids(len(self.bytes_b), mark) for mark in ",;")

    def piece_bytes(self, piece: int) -> bytes:
        name = self.second.id_to_piece(piece)
        if "\n" in name or SPACE_MARK in name.lstrip(SPACE_MARK):
            raise ValueError("the model has tokens that reach from one word into the next")
        return bytes([int(name[3:5], 16)]) if self.second.is_byte(piece) else name.replace(SPACE_MARK, " ").encode()

    def possible_links(self) -> np.ndarray:
        """Codes of all pairs of ids of which one's bytes end with the other's, by second and first id."""
        pairs = set()
        for mine, others, pair in ((self.bytes_a, self.bytes_b, lambda a, b: (b, a)), (self.bytes_b, self.bytes_a, lambda b, a: (b, a))):
            ids: dict[bytes, list[int]] = {}
            for place, token in enumerate(others):
                ids.setdefault(token, []).append(place)
            for place, token in enumerate(mine):
                pairs.update(pair(place, other) for k in range(len(token)) for other in ids.get(token[k:], ()))
        return np.sort(np.array([b * len(self.bytes_a) + a for b, a in pairs], np.int64))

    def recall(self, stretches: set[str]) -> dict[str, tuple[bytes, bytes] | None]:
        """Ids of both tokenizers (little-endian 32-bit integers) at least for these stretches; None
        where one of them doesn't give back the bytes."""
        if self.size > self.limit:
            self.older, self.met, self.size = self.met, {}, 0
        missing = stretches - self.met.keys()
        new = sorted(missing - self.older.keys())
        self.met.update((stretch, self.older[stretch]) for stretch in missing & self.older.keys())
        self.size += sum(map(len, missing))
        # The model puts a space before what it gets, which stands for the stretch's own.
        pieces = self.second.encode([stretch.removeprefix(" ") for stretch in new], num_threads=1)
        for stretch, encoded, b in zip(new, self.first.encode_batch_fast(new, add_special_tokens=False), pieces):
            a = encoded.ids
            b = (b or [self.space]) if stretch[0] == " " else b[1:]
            same = b"".join([self.bytes_a[k] for k in a]) == stretch.encode() == b"".join([self.bytes_b[k] for k in b])
            self.met[stretch] = (array("i", a).tobytes(), array("i", b).tobytes()) if same else None
        return self.met

    def align_texts(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """(n_a, n_b, n_groups, groups_sha256, links) of each text; links are places among the possible ones."""
        out = [(0, 0, 0, "", b"")] * len(texts)
        cut = [STRETCH.findall(f" {text}") if text else [] for text in texts]
        known = self.recall(set().union(*cut))
        rows = []
        for place, stretches in enumerate(cut):
            ids = [known[stretch] for stretch in stretches]
            if ids and None not in ids:
                rows.append((place, *(np.frombuffer(b"".join([pair[side] for pair in ids]), np.int32) for side in (0, 1))))
        if not rows:
            return out
        places, all_a, all_b = zip(*rows)
        ids_a, ids_b = np.concatenate(all_a).astype(np.int64), np.concatenate(all_b).astype(np.int64)
        # Texts end together in both, so no group reaches from one into the next.
        aligned = align(self.sizes_a[ids_a], self.sizes_b[ids_b])
        closing_a, closing_b = aligned.links.rows, aligned.links.columns
        links = np.searchsorted(self.links, ids_b[closing_b] * len(self.bytes_a) + ids_a[closing_a]).astype("<i4")
        words_a, words_b = self.inner_a[ids_a], self.inner_b[ids_b]
        words_a[closing_a], words_b[closing_b] = self.last_a[ids_a[closing_a]], self.last_b[ids_b[closing_b]]
        # Each group's first tokens stand before its second ones.
        words = np.zeros(len(ids_a) + len(ids_b), "<u8")
        words[np.arange(len(ids_a)) + np.append(0, closing_b + 1)[aligned.groups_a]] = words_a
        words[np.arange(len(ids_b)) + (closing_a + 1)[aligned.groups_b]] = words_b
        start = first = 0
        for place, a, b in zip(places, all_a, all_b):
            text = words[start : start + len(a) + len(b)].tobytes().translate(None, b"\0")
            start += len(a) + len(b)
            last = int(np.searchsorted(closing_a + closing_b + 2, start)) + 1
            out[place] = (len(a), len(b), last - first, hashlib.sha256(text[:-1]).hexdigest(), links[first:last].tobytes())
            first = last
        return out


@lru_cache(maxsize=1)
def vocabularies(tokenizer_file: bytes, model_file: bytes) -> Vocabularies:
    """The vocabularies and memory of this worker process, kept from task to task."""
    return Vocabularies(tokenizer_file, model_file)


# ---- whole tables ------------------------------------------------------------------------

def parts_of(texts: list[str | None]) -> Iterator[slice]:
    """Slices of about equal size, so that a batch with long texts isn't cut up all at once."""
    start = size = 0
    for place, text in enumerate(texts):
        size += len(text or "")
        if size > PART_CHARACTERS:
            yield slice(start, place + 1)
            start, size = place + 1, 0
    yield slice(start, len(texts))


def align_documents(docs: DataFrame, tokenizer_file: bytes, model_file: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links) of every row, not yet written.

    ``links`` are places among the possible links, as little-endian 32-bit integers.  A null or empty
    text, and one that a tokenizer doesn't give back byte by byte, has no tokens and no digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_file, model_file))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    names = ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(*shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in parts_of(texts):
                found = known.align_texts(texts[part])
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)] if found else [pa.array([], kind) for kind in kinds]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start : part.stop], *columns], ["doc_id", *names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary")


def count_links(aligned: DataFrame, possible: int) -> np.ndarray:
    """How often each of the possible links occurs in all documents; tasks send one row per link."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(possible, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=possible)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["link", "n"])

    parts = aligned.select("links").mapInArrow(count, "link int, n bigint").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(possible, np.int64)
    counts[parts["link"]] = parts["n"]
    return counts


def score_documents(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Add to each document how many of its links are their second token's most frequent, and
    the sum of its links' counts."""
    shared = aligned.sparkSession.sparkContext.broadcast((counts, best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = [np.frombuffer(value, "<i4") for value in batch.column("links").to_pylist()]
            n_best = pa.array([int(best[found].sum()) for found in links], pa.int64())
            sums = pa.array([int(counts[found].sum()) for found in links], pa.int64())
            kept = [name for name in batch.schema.names if name != "links"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), n_best, sums], [*kept, "n_best", "count_sum"])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in aligned.schema if field.name != "links")
    return aligned.mapInArrow(score, f"{kinds}, n_best bigint, count_sum bigint")


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level tokenizer (a) with a SentencePiece model (b) over all texts.

    Returns the documents and the links.  Documents: (doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256), one row per input row; null and empty texts have zeros and an empty
    digest, and so has a text that a tokenizer doesn't give back byte by byte.  Links: (id_a, id_b, n,
    best), each pair of ids that ends together somewhere, how often it does, and whether no other
    first token is linked with ``id_b`` more often.  Repeated rows count again.
    """
    spark = docs.sparkSession
    files = read_bytes(tokenizer_path), read_bytes(model_path)
    known = vocabularies(*files)
    aligned = reliable_checkpoint(align_documents(docs, *files, doc_id, text))
    counts = count_links(aligned, len(known.links))
    ids_b, ids_a = np.divmod(known.links, len(known.bytes_a))
    # The possible links are ordered by their second token.
    runs = np.flatnonzero(np.diff(ids_b, prepend=-1))
    best = (counts > 0) & (counts == np.repeat(np.maximum.reduceat(counts, runs), np.diff(runs, append=len(counts))))
    used = np.flatnonzero(counts)
    table = pa.table({"id_a": ids_a[used], "id_b": ids_b[used], "n": counts[used], "best": best[used]})
    scored = score_documents(aligned, counts, best).withColumn("n_links", F.col("n_groups"))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return scored.select(*names), spark.createDataFrame(table)


def document_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary of 50,257 tokens and a piece vocabulary of 32,000 meet in each document."""
    docs = Tables(spark, folder).documents
    return align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))[0]
