"""Token ids in compressed binary files that a trainer can read by position.

A file holds blocks of up to 65,536 ids.  The four bytes of each id go to four separate
planes (all lowest bytes, then all second bytes, and so on) and each plane is compressed on
its own: the high planes are nearly constant and shrink to almost nothing.  Behind the
blocks come the documents' ids and lengths and an index of the blocks:

    block plane 0..3 | block plane 0..3 | ... | documents (Arrow stream, zstd) | index (JSON) | index length (8 bytes)

A Parquet table lists the finished files in document order with the position of each one's
first id.  Only listed files count, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.tokens import ID_BYTES, chunk_ids, read_bytes, tokenizer_path
from panelkit.session import ensure_checkpoint_dir
from panelkit.sources import Tables

BLOCK_IDS = 65_536


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI; ``s3a://``, Spark's name for S3, is ``s3://`` to Arrow."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri("s3://" + folder.removeprefix("s3a://") if folder.startswith("s3a://") else folder)


def pack_block(ids: bytes) -> list[bytes]:
    """The compressed byte planes of a run of ids."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes]) -> bytes:
    decompressor = zstandard.ZstdDecompressor()
    columns = [np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes]
    return np.stack(columns, axis=1).tobytes()


class TokenFileWriter:
    """Writes one file; ids stream through, so a document may be of any length."""

    def __init__(self, out):
        self.out, self.pending, self.blocks = out, bytearray(), []
        self.doc_ids: list[pa.Array] = []
        self.lengths: list[int] = []

    def add(self, ids: bytes) -> None:
        self.lengths.append(len(ids) // ID_BYTES)
        self.pending += ids
        size = BLOCK_IDS * ID_BYTES
        whole = len(self.pending) // size * size
        for start in range(0, whole, size):
            self._flush(bytes(self.pending[start : start + size]))
        del self.pending[:whole]

    def _flush(self, ids: bytes) -> None:
        planes = pack_block(ids)
        self.blocks.append([len(ids) // ID_BYTES, *map(len, planes)])
        for plane in planes:
            self.out.write(plane)

    def close(self) -> None:
        if self.pending:
            self._flush(bytes(self.pending))
        docs = pa.table({"doc_id": pa.chunked_array(self.doc_ids), "length": pa.array(self.lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema) as stream:
            stream.write_table(docs)
        packed = zstandard.ZstdCompressor().compress(sink.getvalue().to_pybytes())
        index = json.dumps({"blocks": self.blocks, "documents": len(packed)}).encode()
        self.out.write(packed + index + struct.pack("<q", len(index)))


def read_token_file(file) -> Iterator[tuple[pa.Scalar, int, bytes]]:
    """(document id, position in the file, ids) of each document of an open file."""
    file.seek(file.size() - 8)
    (size,) = struct.unpack("<q", file.read(8))
    file.seek(file.size() - 8 - size)
    index = json.loads(file.read(size))
    file.seek(file.size() - 8 - size - index["documents"])
    packed = zstandard.ZstdDecompressor().decompress(file.read(index["documents"]))
    docs = pa.ipc.open_stream(packed).read_all()
    file.seek(0)
    blocks, buffer, start = iter(index["blocks"]), bytearray(), 0
    for doc_id, length in zip(docs["doc_id"], docs["length"].to_pylist()):
        while len(buffer) < length * ID_BYTES:
            buffer += unpack_block([file.read(n) for n in next(blocks)[1:]])
        yield doc_id, start, bytes(buffer[: length * ID_BYTES])
        del buffer[: length * ID_BYTES]
        start += length


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` must be new and shared by all executors.  A null or empty text is its end id
    alone; null ids come first; rows that share an id follow each other; an empty table gives
    no files.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_bytes(tokenizer_file))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = max(1, rows.rdd.getNumPartitions())
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, writer, first = chunk_ids(shared.value), None, None
        name = f"ids-{uuid.uuid4().hex}.planes"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store, path = open_folder(folder)
                store.create_dir(path)
                writer, first = TokenFileWriter(store.open_output_stream(f"{path}/{name}")), batch.column(0).slice(0, 1)
            writer.doc_ids.append(batch.column(0))
            for value in batch.column(1):
                writer.add(known.encode(value.as_py()) + end)
        if writer is not None:
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), first, pa.array([sum(writer.lengths)], pa.int64())], ["file", "first_id", "n_ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    written = f"{folder}/written"
    ordered.mapInArrow(write, f"file string, first_id {kind}, n_ids bigint").write.parquet(written)
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(written)
    files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read back from the files: (doc_id, start, ids), ids as little-endian
    unsigned 32-bit integers and ``start`` the number of ids of all documents before."""
    files = spark.read.parquet(f"{folder}/files")
    kind = files.schema["first_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_folder(folder)
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    rows, held = [], 0
                    for doc_id, start, ids in read_token_file(file):
                        rows.append((doc_id.as_py(), row["start"] + start, ids))
                        held += len(ids)
                        if held > 1 << 24:
                            yield batch_of(rows, batch.schema.field("first_id").type)
                            rows, held = [], 0
                    yield batch_of(rows, batch.schema.field("first_id").type)

    parts = max(1, files.count())
    return files.repartition(parts, "file").mapInArrow(read, f"doc_id {kind}, start bigint, ids binary")


def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, id_type), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def document_token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return a checksum of each."""
    target = os.path.join(ensure_checkpoint_dir(spark), f"token-files-{uuid.uuid4().hex}")
    write_token_files(Tables(spark, folder).documents, target, tokenizer_path("word_bpe_49k.json"), end_id=1)
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens")
    return read_token_files(spark, target).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
