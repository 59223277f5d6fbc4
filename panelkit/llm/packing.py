"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Documents are dealt into partitions of bounded size and each partition is packed by best-fit
decreasing.  Dual-feasible functions give a lower bound on the sequences a partition needs.  A
partition that meets its bound gives away only its emptiest sequence, any other all that have
free room.  What they give is pooled, dealt anew and packed again, as long as that saves
sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tokens import ID_BYTES, chunk_ids, read_bytes, tokenizer_path
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids: (doc_id, piece, start, length, ids_crc32).

    Each text is encoded and followed by ``end_id``; only longer ones are cut.  A null or
    empty text is one piece of one id.  Repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_file))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    end, width = np.array([end_id], "<u4").tobytes(), capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_ids(shared.value)
        for batch in batches:
            source, piece, start, length, checksum = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = known.encode(value.as_py()) + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    source.append(row)
                    piece.append(k)
                    start.append(at // ID_BYTES)
                    length.append(len(part) // ID_BYTES)
                    checksum.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(checksum, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room r
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, own, made = capacity, made, made + 1
        bins[item] = own
        if left := room - length:
            by_room.setdefault(left, []).append(own)
            rooms |= 1 << left
    return bins


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat: the best bound of two families of
    dual-feasible functions, rounding lengths to multiples of capacity/k, and dropping
    short lengths while counting those that leave no room for them as full."""
    sizes, counts = np.unique(lengths, return_counts=True)
    bound = -(-int((sizes * counts).sum()) // capacity)
    for k in range(1, 25):
        scaled = sizes * (k + 1)
        # In units of capacity / k / (k + 1): exact multiples keep their length.
        units = np.where(scaled % capacity == 0, scaled // capacity * k, scaled // capacity * (k + 1))
        bound = max(bound, -(-int((units * counts).sum()) // (k * (k + 1))))
    weights, short = np.cumsum(sizes * counts), sizes[sizes * 2 <= capacity]
    total, number = np.concatenate([[0], weights]), np.concatenate([[0], np.cumsum(counts)])
    low, high = np.searchsorted(sizes, short), np.searchsorted(sizes, capacity - short, side="right")
    if len(short):
        full = (number[-1] - number[high]) * capacity
        bound = max(bound, int((-(-(full + total[high] - total[low]) // capacity)).max()))
    return bound


def pack_pieces(pieces: DataFrame, capacity: int, partition_rows: int = 50_000) -> DataFrame:
    """Add (sequence_id, offset) to pieces by their ``length`` (1 to ``capacity``).

    Offsets within a sequence start at 0 without gaps.  ``partition_rows`` bounds what one
    task holds.  Other columns pass through; an empty table stays empty.
    """
    pieces = pieces.select("*", F.lit(None).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), F.lit(True).alias("open"))
    order = [name for name in ("doc_id", "piece") if name in pieces.columns]

    def packer(turn: int):
        def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            table = table.sort_by([(name, "ascending") for name in order]).drop_columns(["portion"])
            lengths = table["length"].to_numpy()
            bins, bound = best_fit_decreasing(lengths, capacity), least_bins(lengths, capacity)
            own = turn << 56 | key[0].as_py() << 28
            made, before = int(bins.max()) + 1, pa.compute.count_distinct(table["sequence_id"]).as_py()
            if before and made >= before:
                done = pa.array(np.full(len(lengths), before > bound))
                return table.set_column(table.column_names.index("open"), "open", done)
            by_bin = np.argsort(bins, kind="stable")
            ends = np.cumsum(lengths[by_bin])
            starts = ends - lengths[by_bin]
            first = np.concatenate([[True], np.diff(bins[by_bin]) > 0])
            offsets = np.empty(len(lengths), np.int64)
            offsets[by_bin] = starts - starts[first][np.cumsum(first) - 1]
            room = capacity - np.bincount(bins, weights=lengths)
            # A partition that meets its bound gives away only its emptiest sequence.
            gives = (room > 0) & ((made > bound) | (np.arange(made) == room.argmax()))
            new = {"sequence_id": bins + own, "offset": offsets, "open": gives[bins]}
            for name, values in new.items():
                table = table.set_column(table.column_names.index(name), name, pa.array(values))
            return table

        return pack

    settled: list[DataFrame] = []
    turn, todo, rows, sequences = 0, pieces, pieces.count(), None
    while rows:
        parts = -(-rows // partition_rows)
        deal = F.xxhash64(F.lit(turn), "sequence_id") if turn else F.xxhash64(*order)
        dealt = todo.withColumn("portion", F.pmod(deal, F.lit(parts)))
        packed = reliable_checkpoint(dealt.groupBy("portion").applyInArrow(packer(turn), pieces.schema))
        settled.append(packed.where("not open"))
        todo, turn = packed.where("open"), turn + 1
        rows, left = todo.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if parts == 1 or sequences is not None and packed.agg(F.count_distinct("sequence_id")).first()[0] >= sequences:
            break
        sequences = left
    result = todo
    for part in settled:
        result = result.unionByName(part)
    return result.drop("open")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Cut and pack whole documents: one row per piece with its sequence and place there."""
    return pack_pieces(reliable_checkpoint(cut_documents(docs, tokenizer_file, end_id, capacity)), capacity)


def document_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(Tables(spark, folder).documents, tokenizer_path("word_bpe_49k.json"))
