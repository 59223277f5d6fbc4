"""Top-k search and URL verdicts against plain loops."""

import os

import duckdb
import numpy as np
import pytest

from panelkit.llm.nearest import embedding_neighbours_job, top_k_products
from panelkit.llm.urls import CURATED_RULES, PAGE_URL_PARTS_SQL, judge_urls, page_url_verdicts_job
from panelkit.sources import Tables


def best(vectors, queries, k):
    rows = []
    for query_id, query in queries.items():
        scores = [(-int(sum(a * b for a, b in zip(query, other))), vec_id) for vec_id, other in vectors.items() if vec_id != query_id]
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard", [7, 4096])
@pytest.mark.parametrize("spread", [2, 300])
def test_top_k_with_ties_and_negative_scores(spark, shard, spread):
    random = np.random.default_rng(spread)
    vectors = {k: random.integers(-spread, spread, random.integers(1, 30)).astype(float).tolist() for k in range(150)}
    vectors |= {k: [-5.0, -5.0] for k in range(150, 170)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id bigint, vector array<double>")
    # Rows that take no part.
    odd = spark.createDataFrame([(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [9.0]), (904, [])], frame.schema)
    found = top_k_products(frame.unionAll(odd), frame.where("vec_id % 10 = 0"), 5, shard=shard, query_block=6)
    assert sorted(map(tuple, found.collect())) == best(vectors, {k: v for k, v in vectors.items() if k % 10 == 0}, 5)


def test_fewer_candidates_than_k(spark):
    frame = spark.createDataFrame([(1, [2.0]), (2, [3.0])], "vec_id bigint, vector array<double>")
    assert sorted(map(tuple, top_k_products(frame, frame, 5).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert top_k_products(frame.where("false"), frame, 5).count() == top_k_products(frame, frame.where("false"), 5).count() == 0


def test_queries_from_a_shuffle_and_with_one_id(spark):
    vectors = {k: [float(k % 7), float(-k % 5)] for k in range(60)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id bigint, vector array<double>")
    found = top_k_products(frame, frame.repartition(9), 3, shard=8, query_block=4)
    assert sorted(map(tuple, found.collect())) == best(vectors, vectors, 3)
    twice = spark.createDataFrame([(100, [1.0, 0.0]), (100, [0.0, 2.0])], frame.schema)
    assert [r.score for r in top_k_products(frame, twice, 3).sort("rank").collect()] == [8, 8, 8]


def test_neighbours_of_a_table(spark, folder):
    table = {r.vec_id: r.embedding for r in Tables(spark, folder).embeddings.collect()}
    vectors = {k: [float(np.floor(256.0 * x)) for x in v] for k, v in table.items()}
    want = best(vectors, {k: v for k, v in vectors.items() if k % 50 == 0}, 5)
    assert sorted(map(tuple, embedding_neighbours_job(spark, folder).collect())) == want


# Made-up addresses: hosts with ports, subdomains, look-alikes, missing parts.
URLS = {
    "https://www.Example.ORG/es/1?x=/a#b": ("www.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "ftp://a.com/fr/x://y/de/": ("a.com", "/fr/x://y/de/", "com/fr/", "allow"),
    "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
    "http://org": ("org", "", None, None),
    "http://a.com:80/de/\nb": ("a.com:80", "/de/\nb", None, None),
    "no scheme.org/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_curated_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").selectExpr("*", "'x' AS verdict", "null AS path")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, CURATED_RULES).collect()}
    for page_id, (host, path, rule, verdict) in enumerate(URLS.values()):
        assert got[page_id][:3] == (host, path, rule)
        assert got[page_id][3] == verdict or verdict is None and got[page_id][3] in ("allow", "block")
    assert judge_urls(pages.where("false"), CURATED_RULES).count() == 0


def test_mined_rules_judge_the_rest(spark):
    rows = [(k, f"http://h{k}.org/{'casino' if k % 2 else 'news'}/{k}") for k in range(40)]
    rules = [("block", f"h{k}.org", "/") if k % 2 else ("allow", f"h{k}.org", "/") for k in range(40)]
    rows += [(100, "http://new.net/casino/9"), (101, "http://new.net/news/9")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules, min_support=0.1).collect()}
    assert got[100] == "block" and got[101] == "allow"


def test_url_parts_equal_their_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(odd, 'pages.parquet')}'")
    got = page_url_verdicts_job(spark, odd).select("page_id", "host", "path")
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(PAGE_URL_PARTS_SQL).fetchall())
