"""Spelling variants and the alignment of two tokenizers against plain loops over small rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm.alignment import align, align_tokenizers, document_alignment_job, from_entries, multiply, vocabularies
from panelkit.llm.spelling import Acceptor, document_spellings_job, group_spellings, text_words
from panelkit.llm.tokens import read_bytes, tokenizer_path
from panelkit.sources import Tables

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


# ---- spelling variants -------------------------------------------------------------------

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def variants_by_pairs(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), counts[w], len(near[w]), counts.get(forms.get(w))) for w in counts}


def spellings(words, **options):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(words, **options).collect()}


def test_acceptor_pairs_are_those_one_edit_apart():
    made = random.Random(1)
    words = sorted({"".join(made.choices("abc", k=made.randint(0, 5))) for _ in range(150)})
    acceptor = Acceptor()
    pairs = acceptor.near_pairs(acceptor.state(words))
    assert Counter(map(frozenset, pairs)) == Counter(frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b))


@pytest.mark.parametrize("most_words", [3, 5000])
def test_variants_of_made_up_words(spark, most_words):
    made = random.Random(2)
    counts = {"".join(made.choices("aabé", k=made.randint(5, 8))): made.randint(3, 40) for _ in range(300)}
    counts |= {"x" * 700: 9, "x" * 701: 4, "x" * 350 + "y" + "x" * 349: 3}
    rows = [(word,) for word, n in [*counts.items(), ("abab", 9), ("rarely", 2)] for _ in range(n)] + [(None,), ("",)]
    words = spark.createDataFrame(rows, "word string")
    assert spellings(words, most_words=most_words) == variants_by_pairs(counts)


def test_variants_in_texts(spark, docs, texts):
    found = [word.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for text in texts.values() for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    assert Counter(r.word for r in text_words(docs).collect()) == Counter(found)
    assert spellings(text_words(docs)) == variants_by_pairs({w: n for w, n in Counter(found).items() if len(w) > 4 and n > 2})
    assert spellings(text_words(docs.limit(0))) == {}


def test_every_document_has_a_say(spark, folder):
    total = text_words(Tables(spark, folder).documents).where("length(word) > 4").groupBy("word").count().where("count > 2")
    got = document_spellings_job(spark, folder)
    assert got.agg(F.sum("n")).first() == total.agg(F.sum("count")).first()


# ---- alignment ---------------------------------------------------------------------------

def test_sparse_products_equal_dense_ones():
    made = np.random.default_rng(3)
    left, right = made.integers(0, 2, (7, 5)), made.integers(0, 2, (5, 6))
    product = multiply(from_entries(*np.nonzero(left), 7), from_entries(*np.nonzero(right), 5))
    dense = np.zeros((7, 6), int)
    dense[product.rows, product.columns] = product.values
    assert (dense == left @ right).all() and (product.values > 0).all()


def test_tokens_that_overlap_and_end_together():
    # Bytes 0-6: the first tokens are 0-1, 2, 3-5, 6, the second ones 0, 1-2, 3-4, 5-6.
    found = align(np.array([2, 1, 3, 1]), np.array([1, 2, 2, 2]))
    assert list(zip(found.overlaps.rows, found.overlaps.columns, found.overlaps.values)) == [(0, 0, 1), (0, 1, 1), (1, 1, 1), (2, 2, 2), (2, 3, 1), (3, 3, 1)]
    assert found.groups_a.tolist() == [0, 0, 1, 1] == found.groups_b.tolist()
    assert list(zip(found.links.rows, found.links.columns)) == [(1, 1), (3, 3)]


def aligned_by_offsets(text):
    """(tokens a, tokens b, groups as text, links), or None."""
    known = vocabularies(*map(read_bytes, PATHS))
    if not text:
        return None
    sides = []
    for ids, table in ((known.first.encode(f" {text}", add_special_tokens=False).ids, known.bytes_a), (known.second.encode(text), known.bytes_b)):
        if b"".join(table[k] for k in ids) != f" {text}".encode():
            return None
        sides.append(dict(zip(np.cumsum([len(table[k]) for k in ids]).tolist(), ids)))
    a, b = sides
    ends = sorted(a.keys() & b.keys())
    groups = ["|".join(",".join(str(side[e]) for e in side if start < e <= end) for side in sides) for start, end in zip([0, *ends], ends)]
    return len(a), len(b), ";".join(groups), [(a[e], b[e]) for e in ends]


def test_alignment_of_difficult_texts():
    made = random.Random(4)
    parts = [*"ab cd \n\n\t\r.,!<>|é́ﬁ▁日本  　\u0085\x1c\x00", "'ll", "don't", "123", "🙂", " the", "<|endoftext|>", "<s>", "<0x0A>", "  ", "ation"]
    texts = ["".join(made.choices(parts, k=made.randint(0, 14))) for _ in range(3000)] + [None, " ", "\n", "%" * 999, "日本" * 50]
    known = vocabularies(*map(read_bytes, PATHS))
    for text, (n_a, n_b, n_groups, digest, links) in zip(texts, known.align_texts(texts)):
        want = aligned_by_offsets(text)
        codes = known.links[np.frombuffer(links, "<i4")]
        pairs = [(int(code % len(known.bytes_a)), int(code // len(known.bytes_a))) for code in codes]
        assert (n_a, n_b, n_groups, digest, pairs) == ((*want[:2], len(want[3]), hashlib.sha256(want[2].encode()).hexdigest(), want[3]) if want else (0, 0, 0, "", [])), repr(text)


def test_links_are_counted_over_all_documents(docs, texts):
    rows, links = align_tokenizers(docs.unionAll(docs.where("doc_id = 7")), *PATHS)
    want = {doc_id: aligned_by_offsets(text) for doc_id, text in texts.items()}
    counts = Counter(pair for doc_id, found in want.items() if found for pair in found[3] * (1 + (doc_id == 7)))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert {(r.id_a, r.id_b): (r.n, r.best) for r in links.collect()} == {(a, b): (n, n == most[b]) for (a, b), n in counts.items()}
    got = rows.collect()
    assert len(got) == len(texts) + 1
    for r in got:
        pairs = want[r.doc_id][3] if want[r.doc_id] else []
        assert (r.n_links, r.n_best, r.count_sum) == (len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def test_alignment_of_an_empty_table_and_a_folder(spark, docs, folder):
    rows, links = align_tokenizers(docs.limit(0), *PATHS)
    assert rows.count() == links.count() == 0
    assert document_alignment_job(spark, folder).count() == Tables(spark, folder).documents.count()
