"""Quality scores: agreement with labels that training doesn't see, and rows without a model."""

import os

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm.quality import document_quality_job, estimate_prior, fit_quality, fit_risk, score_quality, text_shape
from panelkit.sources import Tables


def test_prior_and_risk_without_bad_labels():
    # Made-up points: good ones around 2, bad ones around -2, a quarter of the unlabelled ones bad.
    made = np.random.default_rng(1)
    good, mixed = made.normal(2, 1, (3000, 1)), np.append(made.normal(2, 1, 3000), made.normal(-2, 1, 1000))[:, None]
    trusted, unlabelled = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (good, made.permutation(mixed)))
    prior = estimate_prior(trusted, unlabelled)
    assert 0.68 < prior < 0.78
    slope, shift = fit_risk(trusted, unlabelled, prior)
    assert slope > 0 and abs(shift / slope) < 1


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = document_quality_job(spark, folder)
    assert scored.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.3)").isEmpty()
    labels = Tables(spark, folder).labels.select("doc_id", "quality")
    right = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"))
    assert all(row.share > 0.95 for row in right.collect())


def test_rows_without_text_or_model(docs, texts):
    model = fit_quality(docs, docs.where("doc_id in (7, 9, 13)").unionAll(docs.where("doc_id = 7")))
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert got.keys() == texts.keys() and got[0] == got[1] and all(0 <= score <= 1 for score in got.values())
    assert fit_quality(docs, docs.limit(0)) is None and fit_quality(docs.limit(0), docs) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_long_texts_are_described_whole():
    text = "Some words, twice twice. " * 60_000
    parts = text_shape(text)
    assert np.isclose((parts[:4096] ** 2).sum(), 1, atol=1e-3) and np.allclose(parts[:4096], text_shape(text[: len(text) // 2])[:4096], atol=1e-3)
