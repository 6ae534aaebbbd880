"""Near copies, graph ranks and components, and the learning jobs, each checked against a
brute-force computation or held-out data."""

from __future__ import annotations

import glob

import numpy as np
from pyspark.sql import functions as F

from hirescope import queries as q
from hirescope.operators.graph import connected_components, pagerank
from hirescope.plans import ml


def _brute_force_neighbours(sets: dict[int, set], k: int) -> set[tuple]:
    out = set()
    for a, sa in sets.items():
        scored = []
        for b, sb in sets.items():
            if a != b and sa & sb:
                scored.append((-len(sa & sb) / len(sa | sb), b))
        for rank, (neg, b) in enumerate(sorted(scored)[:k], start=1):
            out.add((a, rank, b, round(-neg, 9)))
    return out


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("a", "c", 1.0)]
    both = edges + [(d, s, w) for s, d, w in edges]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    e = spark.createDataFrame(both, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(nodes, e, check_every=5).collect()}
    names = "abcde"
    W = np.zeros((5, 5))
    for s, d, w in both:
        W[names.index(s), names.index(d)] += w
    out = W.sum(1)
    r = np.full(5, 0.2)
    for _ in range(500):
        flow = sum(r[u] * W[u] / out[u] for u in range(5) if out[u] > 0)
        r = 0.15 / 5 + 0.85 * (flow + r[out == 0].sum() / 5)
    for i, n in enumerate(names):
        assert abs(got[n] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark):
    links = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (6, "w"), (5, "w")]
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "node bigint")
    got = {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(links, "node bigint, via string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_speciality_components_are_consistent(spark, sf001):
    rows = q.company_speciality_components(spark, sf001).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.component_id, set()).add(r.company_id)
    for r in rows:
        assert r.component_id == min(sizes[r.component_id])
        assert r.component_size == len(sizes[r.component_id])


def test_pay_model_beats_the_mean_on_held_out_postings(spark, sf001):
    current = q.dedupe_job_postings(spark, sf001)
    feats = ml.pay_features(current, q.load_job_industries(spark, sf001), q.load_companies(spark, sf001))
    paid = feats.where("annual_pay > 0").withColumn("y", F.log1p("annual_pay"))
    held = F.pmod(F.xxhash64("job_id"), F.lit(5)) == 0
    model = ml.train_pay_model(paid.where(~held))
    test = model.transform(paid.where(held))
    mean = paid.where(~held).agg(F.avg("y")).first()[0]
    err = test.agg(F.avg(F.abs(F.col("prediction") - F.col("y"))), F.avg(F.abs(F.lit(mean) - F.col("y")))).first()
    assert err[0] < err[1]


def _held_out_accuracy(feats):
    held = F.pmod(F.xxhash64("job_id"), F.lit(5)) == 0
    model, labels = ml.train_level_model(feats.where(~held))
    names = F.array(*[F.lit(x) for x in labels])
    test = model.transform(feats.where(held)).withColumn("guess", F.element_at(names, F.col("prediction").cast("int") + 1))
    acc = test.agg(F.avg((F.col("guess") == F.col("formatted_experience_level")).cast("double"))).first()[0]
    majority = feats.where(~held).groupBy("formatted_experience_level").count().orderBy(F.desc("count")).first()[0]
    base = feats.where(held).agg(F.avg((F.col("formatted_experience_level") == majority).cast("double"))).first()[0]
    return acc, base


def test_level_model_learns_levels_written_in_titles(spark):
    # Made-up postings for the test: the level is spelled out by the title's first word.
    words = {"Intern": "Internship", "Senior": "Mid-Senior Level", "Director": "Director", "Junior": "Entry Level"}
    roles = ["Analyst", "Engineer", "Nurse", "Designer", "Accountant"]
    rows = [
        (i, f"{w} {roles[i % 5]}", "Text about the job.", level)
        for i, (w, level) in enumerate((w, l) for _ in range(150) for w, l in words.items())
    ]
    df = spark.createDataFrame(rows, "job_id bigint, title string, description string, formatted_experience_level string")
    acc, base = _held_out_accuracy(ml.level_features(df))
    assert acc > 0.9 > base


def test_level_model_on_sample_postings_is_no_worse_than_the_prior(spark, sf001):
    current = q.dedupe_job_postings(spark, sf001)
    feats = ml.level_features(current).where("formatted_experience_level IS NOT NULL")
    acc, base = _held_out_accuracy(feats)
    assert acc >= base - 0.02


def test_title_clusters_merge_seniority_and_spelling(spark):
    # Made-up titles for the test.
    titles = ["Senior Data Engineer", "Data Engineer", "Data Engineer II", "Data Enginer", "Nurse", "Registered Nurse"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "job_id bigint, title string")
    got = {r.title: r.cluster_id for r in ml.title_clustering(df).collect()}
    assert got["Senior Data Engineer"] == got["Data Engineer"] == got["Data Engineer II"] == got["Data Enginer"]
    assert got["Nurse"] != got["Data Engineer"]


def test_titles_of_other_roles_stay_apart_and_none_is_lost(spark):
    titles = ["Associate", "Lead", "Chief of Staff", "Head of Staff", "Dental Assistant", "Dental Associate", "Senior Cook", "Cook", "?!"]
    got = {r.title: r.cluster_id for r in ml.title_clustering(spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    assert set(got) == set(titles)
    assert got["Senior Cook"] == got["Cook"] and len(set(got.values())) == len(titles) - 1


def test_roles_keep_words_that_only_look_like_seniority(spark):
    titles = {
        "Data Entry Clerk": "data entry clerk", "Entry-Level Clerk": "clerk", "Level Designer": "level designer", "Mid Level Designer": "designer",
        "Lead Generation Specialist": "lead generation specialist", "Lead Designer": "designer", "Designer, Lead": "designer",
        "Senior Lead": "senior lead", "Vétérinaire I": "vétérinaire", "Éi Cook II": "éi cook"}
    got = spark.createDataFrame([(t,) for t in titles], "title string").select("title", ml.role_key(F.col("title")).alias("role")).collect()
    assert {r.title: r.role for r in got} == titles


def test_components_of_a_long_chain(spark):
    from hirescope.operators.graph import components

    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components(chain.union(spark.createDataFrame([(5000, 5001)], "a long, b long"))).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(1001), 0), 5000: 5000, 5001: 5000} and len(got) == 1003


def test_small_graphs_are_kept_in_few_files(spark, scratch):
    from hirescope.operators.graph import components

    def files() -> int:
        return len(glob.glob(f"{scratch}/checkpoints/**/rdd-*/part-*", recursive=True))

    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    before = files()
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = components(spark.range(1, 30).selectExpr("id AS a", "id - 1 AS b"), tasks=1).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert {tuple(r) for r in got} == {(n, 0) for n in range(30)}
    assert 0 < files() - before < 40


def test_rounds_over_small_graphs_need_few_tasks(spark, count_tasks):
    from hirescope.operators.graph import components

    chain = spark.range(1, 30).selectExpr("id AS a", "id - 1 AS b")
    got, tasks = count_tasks(lambda: components(chain, tasks=1).collect())
    assert {tuple(r) for r in got} == {(n, 0) for n in range(30)}
    assert 0 < tasks < 200


def test_graphs_of_several_tasks_have_the_same_components(spark, monkeypatch):
    from hirescope.operators import graph

    monkeypatch.setattr(graph, "EDGES_PER_TASK", 10)
    edges = [(i, i + 3) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-5, 200)]
    got = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {n: n % 3 for n in range(63)} | dict.fromkeys(range(100, 140), 100) | {-5: -5, 200: -5}
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)
