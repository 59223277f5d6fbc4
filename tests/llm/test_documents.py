"""Copies, near copies, repeats, mixing and languages against plain loops over small rows."""

import hashlib
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.copies import DOCUMENT_COPIES_SQL, document_copies_job, mark_copies
from panelkit.llm.language import LanguageModel, fit_languages, held_out, predict_languages, text_features, training_texts
from panelkit.llm.mixing import mix_sources
from panelkit.llm.repeats import remove_repeats
from panelkit.llm.similar import PIECE, pieces, possible_partners, sign, similar_groups
from panelkit.sources import Tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep, best, portion_rows", [("smallest", min, 500), ("largest", max, 1)])
def test_copies(docs, texts, keep, best, portion_rows):
    got = {r.doc_id: tuple(r)[1:] for r in mark_copies(docs, keep=keep, portion_rows=portion_rows).collect()}
    for doc_id, text in texts.items():
        same = [k for k, other in texts.items() if folded(other) == folded(text)]
        digest = hashlib.sha256(folded(text).encode()).hexdigest()
        assert got[doc_id] == (best(same), len(same), doc_id == best(same), digest)


def test_repeated_rows_keep_one(docs):
    twice = mark_copies(docs.unionAll(docs))
    assert twice.where("kept").count() == mark_copies(docs).where("kept").count()


def test_copies_equal_their_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(odd, 'documents.parquet')}'")
    got = document_copies_job(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(DOCUMENT_COPIES_SQL).fetchall())


def components(links, nodes):
    name = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    groups = {}
    for row in got:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130))]


def similar_by_pairs(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(folded(text))
        n = min(5, len(words))
        sets[doc_id] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    names = components(links, sets)
    return {k: (len(sets[k]), names[k]) for k in sets}


def test_similar_documents(docs, texts):
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()} == similar_by_pairs(texts)


def test_similar_documents_of_a_table(spark, odd):
    table = Tables(spark, odd).documents.where("doc_id is not null")
    texts = {r.doc_id: r.text for r in table.collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table).collect()} == similar_by_pairs(texts)


def test_bitmaps_keep_every_similar_pair():
    random = np.random.default_rng(5)
    sets = []
    for size in (1, 3, 60, 127, 129, 500, 513, 9000):
        grams = random.integers(0, 2**63, size).astype(np.uint64)
        sets += [grams, grams[: -(-9 * size // 10)], random.integers(0, 2**63, size).astype(np.uint64)]
    rows = {"key": [1] * len(sets), "member": range(len(sets)), "component": range(len(sets)), "n_shingles": map(len, sets), "bits": map(sign, sets)}
    found = set(possible_partners(pa.table({name: pa.array(list(column)) for name, column in rows.items()}), 80)["member"].to_pylist())
    similar = {k for k, a in enumerate(sets) for j, b in enumerate(sets) if j != k and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))}
    assert similar <= found and 23 not in found


def without_repeats(texts, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        result[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def test_repeats(docs, texts):
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()} == without_repeats(texts, 20)


def test_repeats_of_a_table(spark, odd):
    table = Tables(spark, odd).documents
    texts = {r.doc_id: r.text for r in table.collect()}
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(table).collect()} == without_repeats(texts, 20)


def targets(sizes, weights, share, most):
    """Deal the words by weight, fix the sources that reach their limit, deal the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    fixed = {}
    while True:
        open_names = [n for n in names if n not in fixed]
        left = share * sum(sizes.values()) - sum(fixed.values())
        dealt = {n: left * weight[n] / sum(weight[m] for m in open_names) for n in open_names}
        over = [n for n in open_names if dealt[n] > most * sizes[n]]
        if not over:
            return fixed | dealt
        fixed |= {n: most * sizes[n] for n in over}


def test_mix_reaches_targets(spark, odd):
    table = Tables(spark, odd).documents
    rows = mix_sources(table).collect()
    sizes = Counter()
    for row in table.collect():
        sizes[row.source] += len(WORD.findall(row.text or ""))
    want, taken = targets(dict(sizes), (5, 2, 1), 1.5, 2.0), Counter()
    for row in rows:
        assert row.target == pytest.approx(want[row.source]) and row.source_size == sizes[row.source]
        assert row.taken <= 2 * row.size
        taken[row.source] += row.taken
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=40)
    assert sorted(rows, key=str) == sorted(mix_sources(table.repartition(5)).collect(), key=str)


@pytest.mark.parametrize("share", [0.4, 0.6])
def test_mix_makes_up_for_a_long_document(spark, share):
    # 12,000 made-up documents of 1 to 20 words and one that is longer than half of them together.
    rows = spark.range(12_001).selectExpr("id as doc_id", "repeat('w ', if(id = 12000, 80000, 1 + id % 20)) as text", "'a' as source")
    found = mix_sources(rows, share=share).agg(F.sum("taken"), F.first("target"), F.count("*")).first()
    assert found[0] == pytest.approx(found[1], abs=20) and found[2] == 12_001
    crowd = mix_sources(rows.withColumn("text", F.lit("w w")), share=share).agg(F.sum("taken"), F.first("target")).first()
    assert crowd[0] == pytest.approx(crowd[1], abs=2)


def test_mix_of_odd_rows(docs, texts):
    rows = mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    assert all(r.taken == 0 for r in rows if not r["size"])
    assert mix_sources(docs.where("false")).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    table = Tables(spark, os.path.join(data_root, "sf0.01")).documents
    model = fit_languages(table.where(~held_out()))
    found = predict_languages(table.where(held_out()), model).join(table.where("length(text) > 200"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_languages_of_odd_rows(spark, docs, texts, folder):
    model = fit_languages(Tables(spark, folder).documents)
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert {k for k, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, 6}
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(texts)
    assert fit_languages(docs) is None  # no row has a language
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_languages_of_many_copies(spark):
    # Made-up texts: 5 that are repeated 4,000 times each, 5 without letters, and 1,000 different ones.
    copied = spark.range(20_000).selectExpr("concat('zuvo kwizu ', id % 5, if(id % 2 = 0, ' vuzo', ' VUZO')) as text", "'aa' as lang")
    blank = spark.range(20_000).selectExpr("cast(id as string) as text", "'aa' as lang")
    varied = spark.range(1000).selectExpr("concat('temi lar ', id) as text", "'bb' as lang")
    model = fit_languages(copied.unionAll(blank).unionAll(varied))
    asked = spark.createDataFrame([(1, "kwizu zuvo vuzo"), (2, "lar temi lar")], "doc_id int, text string")
    assert {r.doc_id: r.lang_pred for r in predict_languages(asked, model).collect()} == {1: "aa", 2: "bb"}
    chosen = training_texts(copied.unionAll(blank).unionAll(varied)).collect()
    assert Counter(r.lang for r in chosen) == {"aa": 5, "bb": 600}


def test_relatives_are_told_apart_in_pairs():
    # Made-up words that three languages of a family use more or less often.
    random = np.random.default_rng(5)
    words, names = np.array([f"{a}{b}{c}" for a in "bdkl" for b in "aeo" for c in "nrst"]), ("de", "en", "nl")
    habits = random.dirichlet(np.full(len(words), 0.7), 3)
    texts = [(name, " ".join(random.choice(words, 12, p=habit))) for name, habit in zip(names, habits) for _ in range(40)]
    mixed = [" ".join(random.choice(words, 12, p=random.dirichlet(np.ones(3)) @ habits)) for _ in range(300)]

    def model(*chosen):
        own = [(text_features(text), name) for name, text in texts if name in chosen]
        return LanguageModel(np.stack([x for x, _ in own]), np.array([name for _, name in own]))

    whole, pairs = model(*names), [model(*pair) for pair in (names[:2], names[1:], names[::2])]
    for text in mixed:
        name, wins = Counter(pair.predict(text)[0] for pair in pairs).most_common(1)[0]
        assert wins < 2 or whole.predict(text)[0] == name


def test_empty_tables(docs):
    none = docs.where("false")
    for operator in (mark_copies, similar_groups, remove_repeats):
        assert operator(none).count() == 0


def test_similar_texts_are_read_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2 * PIECE + 1)})
    parts = list(pieces(iter([batch, batch.slice(0, 0)])))
    assert [len(part) for part in parts] == [PIECE, PIECE, 1]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
