"""Incident groups against a union-find, and the estimates against exact counts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stormdesk.operators import approx, incidents
from stormdesk.plans import base, jobs
from tests.conftest import sf_dir


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, c in pairs:
        a, b = find(("i", i)), find(("c", c))
        if a != b:
            parent[a] = b
    groups = {}
    for i, c in pairs:
        groups.setdefault(find(("i", i)), (set(), set()))
        groups[find(("i", i))][0].add(i)
        groups[find(("i", i))][1].add(c)
    out = {}
    for ids, cs in groups.values():
        for i in ids:
            out[i] = (min(ids), len(ids), len(cs))
    return out


def test_incident_groups_match_union_find(spark):
    rng = random.Random(5)
    # A long chain plus random links, made up for the test.
    pairs = [(f"id{i:03d}", f"c{i // 2}") for i in range(40)]
    pairs += [(f"id{rng.randrange(200):03d}", f"c{rng.randrange(120)}") for _ in range(150)]
    pairs += [(f"id{i:03d}", f"c{i}") for i in range(40, 41)] + pairs[:5]
    df = spark.createDataFrame(pairs, "id string, cad_number string")
    got = {r["id"]: (r["group_id"], r["group_size"], r["cad_count"]) for r in incidents.incident_groups(df).collect()}
    assert got == _union_find(pairs)


@pytest.fixture(scope="module")
def typed(spark):
    return base.typed_calls(spark, sf_dir("sf0.01")).cache()


def test_distinct_estimates_within_bounds(typed):
    exact = {r[0]: r[1] for r in typed.where(F.col("analysis_neighborhood").isNotNull())
             .groupBy("analysis_neighborhood").agg(F.count_distinct("cad_number")).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_cads_by_neighborhood(typed).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= (2 if v <= 100 else 0.06 * v), k


def test_frequent_types_meet_the_thresholds(typed):
    from stormdesk.functions import canonical_type

    n = typed.count()
    exact = {r[0]: r[1] for r in typed.groupBy(canonical_type(F.col("call_type_original_desc"))).count().collect()
             if r[0] is not None}
    got = {r[0]: r[1] for r in approx.approx_top_call_types(typed).collect()}
    for t, c in exact.items():
        if c > 0.01 * n:
            assert t in got
        if c <= 0.009 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * n


def test_quantiles_meet_the_rank_rule(spark):
    from stormdesk.operators.reports import open_minutes

    docs = base.documents(spark, sf_dir("sf0.01"))
    groups = {}
    for r in open_minutes(docs).collect():
        groups.setdefault(r["call_type"], []).append(r["minutes"])
    for r in approx.approx_resolution_quantiles(docs).collect():
        vals = sorted(groups[r["call_type"]])
        m = len(vals)
        assert r["calls"] == m
        slack = math.ceil(0.01 * m)
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _calls_with_a_pattern(spark):
    """Made-up calls: alarms nearly always change their type, others nearly never; two kinds of neighbourhood."""
    i = F.col("id")
    quiet = i % 6 < 3
    alarm = F.when(quiet, i % 10 < 2).otherwise(i % 10 < 7)
    odd_one = F.xxhash64(i) % 20 == 0
    return spark.range(3000).select(
        i.cast("string").alias("_id"),
        F.concat(F.lit("N"), i % 6).alias("analysis_neighborhood"),
        F.when(alarm, "ALARM").otherwise("NOISE").alias("call_type_original_desc"),
        F.when(alarm != odd_one, "FALSE ALARM").when(alarm, "ALARM").otherwise("NOISE").alias("call_type_final_desc"),
        (F.lit(dt.datetime(2022, 7, 1)).cast("timestamp_ntz") + F.make_dt_interval(hours=(i % 700).cast("int"))).alias("received_datetime"),
        F.array(F.struct(F.lit(0.0).alias("value"))).alias("weather"),
    )


def test_volume_model_names_its_terms(spark):
    glm = jobs.daily_call_volume_model_job(spark, sf_dir("sf0.01")).collect()
    assert {"precip", "temperature", "(intercept)"} <= {r["term"] for r in glm}
