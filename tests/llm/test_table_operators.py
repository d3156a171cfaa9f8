"""Embeddings, top-k search, shards, mixing, archives and links on small made-up tables."""

import gzip
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellscope.llm.links import components, links_in_groups, shared_groups
from dwellscope.llm.mixing import mixed, rising_weights, shard_quota, targets, with_draws, word_count
from dwellscope.llm.near_vectors import cosine_at_least, near_duplicate_vectors
from dwellscope.llm.shards import byte_shards
from dwellscope.llm.top_k import top_k
from dwellscope.llm.web_archives import convert_arc, payload_digest

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0, 0.0], 1), (902, [float("nan"), 1.0], 1), (903, [None, 1.0], 1),
       (904, [float("inf"), 1.0], 1), (905, [1.0, 0.0], None), (906, [], 1), (907, [1.0, 0.0, 0.0], 1)]


def made_vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    near = np.concatenate([base + rng.normal(scale=s, size=base.shape) for s in (0, 0, 0.05, 0.1, 0.2)])
    return [(i, v.astype(np.float32).tolist(), i % 60 % 3) for i, v in enumerate(near)]


def test_near_vectors_against_brute_force(spark):
    made = made_vectors()
    x, label = np.array([r[1] for r in made]), np.array([r[2] for r in made])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(true, False)
    df = spark.createDataFrame(made + ODD, VECTORS)
    rows = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    found = np.array([rows[i].n_links for i in range(len(made))])
    assert (found <= true.sum(axis=1)).all() and found.sum() >= 0.9 * true.sum() > 0
    assert all(rows[i].component_id == i % 60 for i in range(180))
    assert all((rows[r[0]].n_links, rows[r[0]].component_id, rows[r[0]].kept) == (0, r[0], True) for r in ODD)
    assert near_duplicate_vectors(df.where("false")).count() == 0


def test_large_groups_are_compared_in_parts(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=8) + rng.normal(scale=0.05, size=(70, 8))
    rows = spark.createDataFrame([(i, 1, v.tobytes()) for i, v in enumerate(x)], "id long, copies long, payload binary")
    buckets = rows.select("id", F.lit(1).alias("size"), F.explode(F.array(F.lit(5), F.col("id") % 2)).alias("bucket"))
    met = shared_groups(buckets, rows_per_part=15)
    found = links_in_groups(rows.join(met, "id"), cosine_at_least(0.98)).groupBy("id").agg(F.sum("n_links").alias("n"))
    true = cosine_at_least(0.98)(np.array([v.tobytes() for v in x], dtype=object)).sum(axis=1) - 1
    assert {r.id: r.n for r in found.collect()} == {i: n for i, n in enumerate(true.tolist()) if n}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found.get(i, i) == 0 for i in range(41)) and all(found[i] == 100 for i in range(101, 130))
    assert found[201] == 200


def test_top_k_against_brute_force(spark):
    made = [(i, v, 0) for i, v, _ in made_vectors()]
    rows = spark.createDataFrame(made + ODD, VECTORS)
    found = top_k(rows, F.col("vec_id") % 50 == 0, candidates_per_block=64, queries_per_block=2)
    x = np.floor(256 * np.array([r[1] for r in made])).astype(int)
    true = []
    for q in range(0, len(made), 50):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        true += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    # Vectors of two numbers are only compared with each other: 900 asks, but takes no part.
    assert sorted(map(tuple, found.where("query_id < 900").collect())) == true
    assert top_k(rows.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert top_k(rows.where("false"), F.lit(True)).count() == 0


def test_shards_are_equal_in_bytes_and_gapless(spark):
    rows = [(i, 1 + i * 37 % 100, i % 7) for i in range(1000)] + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "doc_id long, size long, shard int")
    found = byte_shards(df, "size", ["doc_id"], 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 1003 and len(sizes) == 8 and sizes.max() - sizes.min() <= 200
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    ordered = found.dropna().sort_values("doc_id")
    assert ordered.shard.is_monotonic_increasing
    assert byte_shards(df.where("false"), "size", ["doc_id"], 8).count() == 0


def test_targets_share_what_full_sources_cannot_take():
    assert targets({"a": 100, "b": 10}, {"a": 1, "b": 1}) == {"a": 80, "b": 30}
    assert targets({"a": 0, None: 0}, {"a": 1, None: 2}) == {"a": 0, None: 0}


def test_tree_deals_every_block_to_one_shard():
    quotas = np.array([100, 0, 7, 1000])
    parts = [shard_quota(quotas, 13, s, seed=1) for s in range(13)]
    for k, quota in enumerate(quotas):
        assert sorted(i for a, n in parts for i in range(a[k], a[k] + n[k])) == list(range(quota))
    assert max(n.sum() for _, n in parts) - min(n.sum() for _, n in parts) <= 4


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "word " * (1 + i % 20), "abc"[min(i % 10, 2)]) for i in range(2000)]
    rows += [(5000 + i, "more words", None) for i in range(100)] + [(6000, None, "a"), (6001, "", "only empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = with_draws(docs, word_count("text"), rising_weights).withColumn("n", word_count("text")).toPandas()
    assert len(plan) == len(rows) and plan.draws.map(len).max() <= 3
    taken = (plan.n * plan.draws.map(len)).groupby(plan.source.fillna("-")).sum()
    for source, target in plan.groupby(plan.source.fillna("-")).target.first().items():
        assert abs(taken[source] - target) <= 20
    again = with_draws(docs.repartition(5), word_count("text"), rising_weights).toPandas()
    assert dict(zip(plan.doc_id, map(str, plan.draws))) == dict(zip(again.doc_id, map(str, again.draws)))
    assert mixed(docs, word_count("text"), rising_weights).count() == plan.draws.map(len).sum()
    assert with_draws(docs.where("false"), word_count("text"), rising_weights).count() == 0


@pytest.mark.parametrize("version", [1, 2])
def test_archives_of_both_versions(spark, version):
    """The archives are made up for the test."""
    fields = "URL IP-address Archive-date Content-type " + "Result-code Checksum Location Offset Filename " * (version == 2)
    about = f"{version} 0 test\n{fields}Archive-length\n".encode()
    head = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
    pages = {"http://a/1": b"same\r\n\r\nWARC/1.1\r\n\nlines", "http://a/2": b"same\r\n\r\nWARC/1.1\r\n\nlines",
             "http://a/3": b"", "http://a/4": b"", "http://a/5": b"\n\n" + b"x" * 100_000, "http://a/6": "é\n".encode()}
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about
    for n, (url, payload) in enumerate(pages.items()):
        more = b"200 - - 0 t.arc " * (version == 2)
        out += b"\n%s 1.2.3.4 2001020304050%d text/html %s%d\n" % (url.encode(), n, more, len(head + payload)) + head + payload
    out += b"\ndns:a 1.2.3.4 20010203040506 text/dns " + b"200 - - 0 t.arc " * (version == 2) + b"9\n1.2.3.4\n\n\n"
    folder = tempfile.mkdtemp(prefix="arc-", dir="/tmp")
    with gzip.open(f"{folder}/t.arc.gz", "wb") as f:
        f.write(out)
    rows = {r.target_uri: r for r in convert_arc(spark, f"{folder}/t.arc.gz", f"{folder}/warc").collect()}
    assert rows["dns:a"].type == "resource" and rows["filedesc://t.arc"].type == "warcinfo"
    later = {"http://a/1": "http://a/2", "http://a/3": "http://a/4"}
    for url, payload in pages.items():
        r = rows[url]
        assert (r.payload_digest, r.payload_bytes, r.head) == (payload_digest(payload), len(payload), head)
        assert (r.type, r.refers_to_uri) == (("revisit", later[url]) if url in later else ("response", None))
        assert r.payload == (b"" if url in later else payload) and r.date.startswith("2001-02-03T04:05:0")
    assert rows["http://a/1"].refers_to == rows["http://a/2"].record_id
