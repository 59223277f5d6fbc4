"""The stages in a row over odd rows: columns stay, decisions take effect, clean rows stay."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.session import reliable_checkpoint
from tests.llm.conftest import passage


@pytest.mark.parametrize("language", [None, "en"])
def test_stages(spark, docs, scratch, language):
    docs = docs.withColumn("lang", F.lit(language).cast("string"))
    columns, kept = docs.columns, {}
    rows = docs.unionAll(docs.where("doc_id = 7"))  # a repeated row
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, rows, "").write.parquet(f"{scratch}/{k}")
        rows = spark.read.parquet(f"{scratch}/{k}")
        kept[name] = sorted(r.doc_id for r in rows.select("doc_id").collect())
        assert rows.columns == columns or name == "packing"
    assert {0, 1, 2, 6}.isdisjoint(kept["exact copies"]) and len(set(kept["exact copies"])) == len(kept["exact copies"])
    assert {7, 12, 13, 14}.issubset(kept["near copies"]) and {8, 9, 10}.isdisjoint(kept["near copies"])
    assert set(kept["packing"]) == set(kept["source mix"]) <= set(kept["near copies"])


def test_documents_without_id_stay(spark, scratch):
    # Made-up prose: a copy, a near copy and a text without letters among documents without an id.
    one, two, three = passage(1, 60), passage(4, 900), passage(3, 90)
    texts = [(None, one), (None, one.upper()), (None, two), (None, "123 --"), (None, three), (5, two + " end")]
    rows = spark.createDataFrame([(k, text, "a", "en") for k, text in texts], "doc_id bigint, text string, source string, lang string")
    kept = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, rows, "").write.parquet(f"{scratch}/{k}")
        rows = spark.read.parquet(f"{scratch}/{k}")
        kept[name] = rows.collect()
    found = {name: sorted((r.doc_id or 0, r.text.lower()) for r in kept[name]) for name in kept if name != "packing"}
    assert found["language identification"] == sorted((k or 0, text.lower()) for k, text in texts if text != "123 --")
    assert found["exact copies"] == sorted([(0, one), (0, two), (0, three), (5, two + " end")])
    assert found["near copies"] == sorted([(0, one), (0, three), (5, two + " end")])
    assert set(found["source mix"]) == set(found["near copies"])
    assert len(kept["packing"]) == len(kept["source mix"]) and {r.doc_id for r in kept["packing"]} == {None, 5}


def test_missing_languages_are_named_and_columns_stay(spark):
    # Made-up texts in two languages; some lack their label, and the columns have names of the kind that stages use.
    words = {"en": "the house and the river with old trees", "de": "das haus und der fluss mit alten bäumen"}
    texts = [(k, f"{words[name]} {passage(k, 30)} {words[name]}", name) for k, name in enumerate(["en", "de"] * 20)]
    rows = [(k, text, "a", name if k > 5 else None, -k, f"s{k}", k + 1, k + 2, f"p{k}") for k, text, name in texts]
    kinds = "doc_id bigint, text string, source string, lang string, row_id bigint, text_sha256 string, mix_copy int, mix_copies int, lang_pred string"
    docs = spark.createDataFrame([*rows, (99, "12 --", "a", "en", 0, "", 0, 0, "")], kinds)
    want = {k: (k, text, "a", name, -k, f"s{k}", k + 1, k + 2, f"p{k}") for k, text, name in texts}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, ""))
        found = docs.collect()
        assert found and all(tuple(row) == want[row.doc_id] for row in found), name
        if name == "language identification":
            assert len(found) == len(want)
