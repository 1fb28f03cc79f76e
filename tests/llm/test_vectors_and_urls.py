"""Nearest neighbours and url filters on small rows."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from sensorlake.llm import neighbours, url_filters


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 64)).astype("f4")
    points[40:80] = points[0]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (920, [0.0] * 64), (940, [float("nan")] * 64), (960, [None] + [1.0] * 63)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, block=200).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    wide, hits = points.astype("f8"), 0
    for i in range(0, 600, 20):
        scores = (wide * wide[i]).sum(1)
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:20]
        assert len(found[i]) == 20
        hits += len(set(best) & set(found[i]))
    assert set(found) == set(range(0, 600, 20))
    assert found[0] == list(range(40, 60))
    assert hits >= 0.9 * 600
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(vectors.where("vec_id < 3"), F.lit(True)).count() == 6


def test_rules_and_templates(spark):
    urls = {
        1: "https://A.Example.org/es/1", 2: "http://example.org/en/17?x=/es/", 3: "http://x.net/es/1", 4: "https://shop.com/de/5#top", 5: "https://org/",
        6: None, 7: "no url", 8: "http://notexample.org/es/1", 9: "http://b.com/fr/", 10: "ftp://x.org",
    }
    rows = list(urls.items()) + [(100 + i, f"http://shop.com/{'de' if i % 2 else 'xx'}/{i}") for i in range(60)]
    found = {r.page_id: r for r in url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i: found[i].rule for i in urls} == {1: "example.org/es/", 2: "example.org/en/1", 3: None, 4: "com/de/", 5: "org/", 6: None, 7: None, 8: "org/", 9: "com/fr/", 10: None}
    assert (found[1].host, found[1].path, found[6].host, found[7].path) == ("a.example.org", "/es/1", "", "")
    assert (found[1].verdict, found[8].verdict) == ("block", "allow")
    assert found[100].template == "/xx/*" and found[100].verdict == "allow"
    assert url_filters.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_templates_without_labels(spark):
    """A host's blocked branches do not block its others; a host without labels goes by the same paths elsewhere."""
    paths = [f"http://{host}/{part}/{i}" for host, n in (("shop.com", 30), ("a.net", 20), ("b.net", 3)) for part in ("de", "en", "fr") for i in range(n * (3 if part == "de" else 1))]
    found = url_filters.judge_urls(spark.createDataFrame(list(enumerate(paths)), "page_id long, url string")).collect()
    assert len(found) == len(paths)
    assert {(r.host, r.path[:3], r.verdict) for r in found} == {(h, f"/{p}", "block" if p == "de" else "allow") for h in ("shop.com", "a.net", "b.net") for p in ("de", "en", "fr")}


def test_templates_tell_deep_and_busy_branches_apart(spark):
    """Fixed segments stay apart among many variable ones, and below any number of others."""
    paths = [f"/u/v/w/x/{part}/{i}" for part in ("ads", "news") for i in range(40)] + [f"/u/v/w/x/{i}/0" for i in range(40)]
    rows = [(i, f"http://a.com{path}") for i, path in enumerate(paths)]
    rules = (("a.com", "/u/v/w/x/ads/1", "block"), ("a.com", "/u/v/w/x/news/1", "allow"))
    found = {r.page_id: r for r in url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [found[i].template for i in (0, 40, 80)] == ["/u/v/w/x/ads/*", "/u/v/w/x/news/*", "/u/v/w/x/*/0"]
    assert [found[i].verdict for i in (0, 40, 80)] == ["block", "allow", "allow"]
