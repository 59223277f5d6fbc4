"""Token counts, token files and packing against the tokenizer libraries themselves."""

import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelkit.llm.counts import token_counts
from panelkit.llm.packing import best_fit_decreasing, cut_documents, least_bins, pack_documents
from panelkit.llm.token_files import BLOCK_IDS, open_folder, pack_block, read_token_files, unpack_block, write_token_files
from panelkit.llm.tokens import tokenizer_path
from panelkit.sources import Tables

WORD_BPE = tokenizer_path("word_bpe_49k.json")
PIECE_BPE = tokenizer_path("piece_bpe_32k.model")


def word_ids(text):
    return Tokenizer.from_file(WORD_BPE).encode(text or "", add_special_tokens=False).ids + [1]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("frequent", [2, 5000])
def test_counts_equal_the_model(docs, texts, frequent):
    model = SentencePieceProcessor(model_file=PIECE_BPE)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, PIECE_BPE, frequent=frequent).collect()}
    assert got == {k: (len((t or "").encode()), len(model.encode(t or ""))) for k, t in texts.items()}


def test_counts_over_a_table(spark, odd):
    model = SentencePieceProcessor(model_file=PIECE_BPE)
    table = Tables(spark, odd).documents
    want = sorted((r.doc_id, len(model.encode(r.text or ""))) for r in table.collect())
    assert sorted((r.doc_id, r.n_tokens) for r in token_counts(table, PIECE_BPE).collect()) == want


def test_blocks_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, BLOCK_IDS + 5, dtype=np.uint32).tobytes()
    assert unpack_block(pack_block(ids)) == ids


def test_token_files_round_trip(spark, docs, texts, scratch):
    write_token_files(docs, f"{scratch}/ids", WORD_BPE, end_id=1)
    got = sorted((r.doc_id, r.start, bytes(r.ids)) for r in read_token_files(spark, f"{scratch}/ids").collect())
    start, want = 0, []
    for doc_id, text in sorted(texts.items()):
        ids = word_ids(text)
        want.append((doc_id, start, as_bytes(ids)))
        start += len(ids)
    assert got == want


def test_empty_table_gives_no_tokens(spark, docs, scratch):
    none = docs.where("false")
    write_token_files(none, f"{scratch}/ids", WORD_BPE, end_id=1)
    assert read_token_files(spark, f"{scratch}/ids").count() == 0
    assert token_counts(none, PIECE_BPE).count() == 0
    assert pack_documents(none, WORD_BPE).count() == 0


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_keeps_every_id_once(docs, texts):
    rows = pack_documents(docs, WORD_BPE, capacity=256).collect()
    sequences = check_places(rows, 256)
    assert sequences == least_bins(np.array([r.length for r in rows]), 256)
    for doc_id, text in texts.items():
        ids = as_bytes(word_ids(text))
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        assert pieces == [(k, at // 4, len(ids[at : at + 1024]) // 4, zlib.crc32(ids[at : at + 1024])) for k, at in enumerate(range(0, len(ids), 1024))]


def test_packing_in_small_partitions_exchanges_leftovers(spark):
    from panelkit.llm.packing import pack_pieces

    lengths = np.random.default_rng(3).integers(1, 70, 900).tolist()
    pieces = spark.createDataFrame([(k, 0, n) for k, n in enumerate(lengths)], "doc_id bigint, piece int, length bigint")
    rows = pack_pieces(pieces, 100, partition_rows=60).collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    assert check_places(rows, 100) <= 1.01 * least_bins(np.array(lengths), 100) + 1


def fewest_bins(lengths, capacity):
    """By trying every way to fill a bin that holds the first item."""
    if not lengths:
        return 0
    first, rest, best = lengths[0], lengths[1:], len(lengths)
    for n in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), n):
            if first + sum(rest[k] for k in chosen) <= capacity:
                best = min(best, 1 + fewest_bins([x for k, x in enumerate(rest) if k not in chosen], capacity))
    return best


def test_bound_never_exceeds_the_optimum():
    random = np.random.default_rng(5)
    for _ in range(60):
        lengths = random.integers(1, 21, 6)
        optimum = fewest_bins(lengths.tolist(), 20)
        assert least_bins(lengths, 20) <= optimum <= best_fit_decreasing(lengths, 20).max() + 1


def test_folders_on_s3_by_the_name_spark_gives_them():
    found, path = open_folder("s3a://corpus/ids?region=eu-west-1")
    assert (found.type_name, path) == ("s3", "corpus/ids")
