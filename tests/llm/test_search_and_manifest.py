"""Nearest neighbours, ranked search and the Merkle manifest, on small made-up rows and against plain versions."""

from __future__ import annotations

import os
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import manifest, ranked_search, vector_search


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


# -- nearest neighbours ---------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, rank string"


def exact_neighbours(rows, k, asks):
    """Every query against every other row, equal products by smaller id."""
    out = set()
    for query, vector in rows:
        if asks(query):
            near = sorted((-float((np.array(vector, np.float64) * np.array(v, np.float64)).sum()), i) for i, v in rows if i != query)
            out |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(near[:k])}
    return out


def test_few_vectors_equal_brute_force_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(0)
    good = [(i, draw.integers(-2, 3, 4).astype(float).tolist()) for i in range(60)]
    good = [(i, v if any(v) else [1.0, 0.0, 0.0, 0.0]) for i, v in good] + [(i, [20.0, 10.0, 0.0, 10.0]) for i in range(60, 120)]
    odd = [(200, None), (210, [0.0] * 4), (220, [1.0, None, 0.0, 0.0]), (230, [float("nan")] * 4), (240, [1.0, 2.0]), (None, [9.0] * 4), (250, [])]
    df = frame(spark, [(i, v, "x") for i, v in good + odd], VECTORS)
    found = vector_search.nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=5, recall=1.0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got, want = {tuple(r) for r in found.collect()}, exact_neighbours(good, 5, lambda i: i % 10 == 0)
    assert {r[:2] for r in got} == {r[:2] for r in want}
    assert len(got & want) >= 0.9 * len(want)
    # the 60 equal vectors are found in the order of their ids
    assert [r.vec_id for r in found.where("query_id = 110").orderBy("rank").collect()] == [60, 61, 62, 63, 64]


def test_no_more_vectors_than_wanted_and_none_at_all(spark):
    df = frame(spark, [(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (2, [-1.0, 0.0], "")], VECTORS)
    found = vector_search.nearest_neighbours(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert vector_search.nearest_neighbours(df.where("false"), F.lit(True)).count() == 0
    assert vector_search.nearest_neighbours(df, F.lit(False)).count() == 0


def test_recall_against_brute_force(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = {(r.query_id, r.vec_id) for r in vector_search.embedding_neighbours(spark, source).collect()}
    rows = spark.read.parquet(f"{source}/embeddings.parquet").toPandas().sort_values("vec_id")
    vectors, ids = np.array(rows.embedding.tolist(), np.float64), rows.vec_id.to_numpy()
    asks = np.flatnonzero(ids % 20 == 0)
    products = vectors[asks] @ vectors.T
    products[np.arange(len(asks)), asks] = -np.inf
    true = {(ids[q], ids[e]) for q, near in zip(asks, np.argsort(-products, 1)[:, :20]) for e in near}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_heap_walks_cells_by_falling_product():
    draw = np.random.default_rng(1)
    books = vector_search.Codebooks(np.eye(5), np.eye(7), draw.integers(0, 3, (5, 7)))
    first, second = draw.normal(size=5), draw.normal(size=7)
    walked = list(books.visited(first, second, 35, 0))
    assert len(walked) == (books.counts > 0).sum() == len(set(walked))
    sums = [first[i] + second[j] for i, j in walked]
    assert sums == sorted(sums, reverse=True)
    assert len(list(books.visited(first, second, 1, int(books.counts.sum())))) == len(walked)  # too few entries: it goes on


# -- ranked search ----------------------------------------------------------------

def ranked_by_sql(tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table)
    return set(con.execute(ranked_search.BENCHMARK_RANKING_SQL).fetchall())


def test_ranking_equals_sql_on_odd_rows(spark):
    long = "common " * 30_000 + "rare"
    texts = ["Rare common", "rare rare common", None, "", "... --", "COMMON", "naïve Été común", long, "été", "x1 x2 2024"]
    docs = frame(spark, [(i, t, "n") for i, t in enumerate(texts * 8)], "doc_id long, text string, score string")
    items = frame(spark, [(3, "Rare été!"), (1, "common x1, absent"), (2, None), (4, "nowhere"), (None, "rare"), (5, ""), (3, "rare 2024")], "item_id long, text string")
    found = ranked_search.ranked_documents(docs, items)
    assert {tuple(r) for r in found.collect()} == ranked_by_sql({"documents": docs.toArrow(), "benchmark": items.where("item_id is not null").toArrow()})
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranking_of_given_documents_equals_sql(spark, scale, monkeypatch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet").toArrow() for name in ("documents", "benchmark")}
    want = ranked_by_sql(tables)
    assert {tuple(r) for r in ranked_search.benchmark_ranking(spark, source).collect()} == want
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 3_000)  # the same in several passes
    assert {tuple(r) for r in ranked_search.benchmark_ranking(spark, source).collect()} == want


# -- manifest ---------------------------------------------------------------------

def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [plain_digest(*nodes[at:at + 2]) for at in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # 2: several rounds of small arrays
    groups = {None: [5], "de": [-3, 0, 7, 32767, 32768, 90_000], "en": list(range(0, 330, 10)), "é": [2**40, 2**41]}
    rows = [(g, i, plain_digest(str(g), str(i)), "x") for g, ids in groups.items() for i in ids]
    df = frame(spark, rows, "lang string, doc_id long, leaf string, root string")
    found = manifest.add_proofs(df, "lang", "doc_id").checkpoint()
    subroots = {g: plain_root([plain_digest(str(g), str(i)) for i in ids]) for g, ids in groups.items()}
    root = plain_root([subroots[g] for g in (None, "de", "en", "é")])
    assert {(r.lang, r.doc_id, r.slot, r.subroot, r.root) for r in found.collect()} == {
        (g, i, at, subroots[g], root) for g, ids in groups.items() for at, i in enumerate(ids)}
    up = manifest.folded(manifest.folded(F.col("leaf"), F.col("slot"), F.col("siblings")), F.col("group_slot"), F.col("group_siblings"))
    assert found.where(up == F.col("root")).count() == len(rows)


def test_manifest_with_repeated_keys_missing_keys_and_no_rows(spark):
    rows = [("en", 1, "aa"), ("en", 1, "aa"), ("en", 2, "cc"), ("en", 2, "bb"), ("en", None, "dd")]
    df = frame(spark, rows, "lang string, doc_id long, leaf string")
    up = manifest.folded(F.col("leaf"), F.col("slot"), F.col("siblings"))
    found = manifest.add_proofs(df, "lang", "doc_id").select("leaf", (up == F.col("subroot")).alias("fits"), "root").collect()
    assert sorted((r.leaf, r.fits) for r in found if r.leaf != "dd") == [("aa", True), ("aa", True), ("bb", True), ("cc", False)]
    assert [r.root for r in found if r.leaf == "dd"] == [None]
    assert {r.root for r in found if r.leaf != "dd"} == {plain_digest("aa", "bb")}
    assert manifest.add_proofs(df.where("false"), "lang", "doc_id").count() == 0


def test_leaves_tell_null_and_empty_apart(spark):
    df = frame(spark, [(None, "a"), ("", "a"), ("1:a", None)], "x string, y string")
    want = {plain_digest("-", "1:a"), plain_digest("0:", "1:a"), plain_digest("3:1:a", "-")}
    assert {r[0] for r in df.select(manifest.leaf_digest([F.col("x"), F.col("y")])).collect()} == want
