"""Sketch estimates, crash clusters, the risk model and latest versions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from crashframe.functions import is_valid_vin
from crashframe.operators import graph
from crashframe.operators.graph import connected_components
from crashframe.plans import aggregates, clusters, estimates, risk_model, versions
from crashframe.sources.tables import load_crash_tables
from tests.builders import rows, tables


def test_vin_estimates_within_five_percent(spark, odd):
    t = load_crash_tables(spark, odd)
    exact = {r.VEH_MAKE_ID: r.vin_count for r in aggregates.distinct_vins_per_make(t).collect()}
    for r in estimates.approx_distinct_vins_by_make(t).collect():
        assert abs(r.vin_estimate - exact[r.VEH_MAKE_ID]) <= 0.05 * exact[r.VEH_MAKE_ID]


def test_top_makes_within_bounds(spark, odd):
    t = load_crash_tables(spark, odd)
    exact = t.distinct("units").groupBy("VEH_MAKE_ID").count().toPandas()
    n = exact["count"].sum()
    counts = dict(zip(exact.VEH_MAKE_ID.where(exact.VEH_MAKE_ID.notna(), None), exact["count"]))
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.VEH_MAKE_ID: r.approx_units for r in estimates.approx_top_makes(t).collect()}
    assert len(got) == 10
    for make, est in got.items():
        assert abs(est - counts[make]) <= 0.005 * n
        assert counts[make] >= tenth - 0.01 * n
    for make, c in counts.items():
        if c > tenth + 0.01 * n:
            assert make in got


def test_age_quantiles_rank_bounds(spark, odd):
    t = load_crash_tables(spark, odd)
    ages = t.distinct("persons").where("PRSN_AGE IS NOT NULL").select("PRSN_INJRY_SEV_ID", "PRSN_AGE").toPandas()
    for r in estimates.approx_age_quantiles(t).collect():
        key = ages.PRSN_INJRY_SEV_ID.isna() if r.PRSN_INJRY_SEV_ID is None else ages.PRSN_INJRY_SEV_ID == r.PRSN_INJRY_SEV_ID
        group = ages[key].PRSN_AGE
        n = len(group)
        assert r.persons == n
        for q, v in ((0.5, r.age_p50), (0.9, r.age_p90)):
            assert v in set(group)
            assert (group < v).sum() <= q * n + 0.01 * n
            assert (group <= v).sum() >= q * n - 0.01 * n


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {m: min(g) for g in groups.values() for m in g}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, j) for j in range(1001, 1040)]
    edges = spark.createDataFrame(chain + star + [(5, 5)], "u long, v long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == _union_find(chain + star)


def test_each_round_leaves_a_smaller_graph(spark):
    chain = spark.range(20_000).select((F.col("id") + 1).alias("u"), F.col("id").alias("v"))
    sizes, edges = [20_000], graph._contracted(chain, graph._merges(chain)).localCheckpoint()
    for _ in range(3):
        edges = graph._contracted(edges, graph._merges(edges)).localCheckpoint()
        sizes.append(edges.count())
    assert sizes[-1] < sizes[0] / 2


def test_vehicle_clusters_match_union_find(spark, sf0001):
    t = load_crash_tables(spark, sf0001)
    links = t.raw("units").where(is_valid_vin("VIN")).select("VIN", "CRASH_ID").distinct().toPandas()
    pairs = []
    for _, g in links.groupby("VIN"):
        ids = sorted(g.CRASH_ID)
        pairs += [(ids[0], x) for x in ids[1:]]
    comp = _union_find(pairs)
    sizes = pd.Series(comp).value_counts()
    want = {c: (root, sizes[root]) for c, root in comp.items()}
    got = {r.CRASH_ID: (r.cluster_id, r.cluster_size) for r in clusters.vehicle_crash_clusters(t).collect()}
    assert got == want


def test_valid_vin_rule(spark):
    # made-up identifiers for the test
    df = spark.createDataFrame([("1HGCM82633A004352",), ("1HGCM82633A00435I",), ("1hgcm82633a004352",),
                                (" 1HGCM82633A004352",), ("UNKNOWN",), (None,)], "VIN string")
    assert [r.ok for r in df.select(is_valid_vin("VIN").alias("ok")).collect()] == [
        True, False, False, False, False, False]


def test_risk_model_without_training_examples(spark):
    person = {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DEATH_CNT": 0}
    assert risk_model.fatality_risk_model(tables(spark)).count() == 0
    assert risk_model.fatality_risk_model(tables(spark, persons=[person])).first().p_killed == 0.5


def test_latest_amendment_of_each_unit_wins(spark, tmp_path):
    units = tables(spark, units=[
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_COLOR_ID": "RED", "TOT_INJRY_CNT": 9},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_COLOR_ID": "BLU"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_COLOR_ID": "GRN", "TOT_INJRY_CNT": 0}]).raw("units")

    def amendment(crash, number, day, color):
        row = units.limit(1).withColumns({"CRASH_ID": F.lit(crash).cast("long"), "VEH_COLOR_ID": F.lit(color),
                                          "RECEIVED_TIME": F.lit(f"2024-01-{day} 00:00:00").cast("timestamp"),
                                          "AMENDMENT_ID": F.lit(number).cast("long")})
        return row

    late = amendment(1, 5, "02", "OLD")
    changes = amendment(1, 3, "09", "TIE").union(amendment(1, 4, "09", None)).union(late).union(amendment(3, 1, "01", "NEW"))
    got = versions.unit_latest_version(units, changes, str(tmp_path / "store"))
    assert sorted((r.CRASH_ID, r.VEH_COLOR_ID) for r in got.collect()) == [(1, None), (2, "GRN"), (3, "NEW")]
    stored = versions.newest_units(changes)
    assert versions.amend_units(stored, late).exceptAll(stored).isEmpty()


def test_one_row_per_unit_keeps_values_of_one_row(spark, odd):
    t = load_crash_tables(spark, odd)
    cols = ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "TOT_INJRY_CNT"]
    got = aggregates.one_row_per_unit(t)
    assert got.count() == t.raw("units").select("CRASH_ID", "UNIT_NBR").distinct().count()
    assert got.subtract(t.raw("units").select(*cols)).count() == 0


def test_cluster_summary_matches_a_direct_count(spark, sf0001):
    t = load_crash_tables(spark, sf0001)
    units = t.distinct("units").toPandas()
    valid = units[units.VIN.fillna("").str.fullmatch(r"[A-HJ-NPR-Z0-9]{17}")]
    links = valid[["VIN", "CRASH_ID"]].drop_duplicates()
    pairs = []
    for _, g in links.groupby("VIN"):
        ids = sorted(g.CRASH_ID)
        pairs += [(ids[0], x) for x in ids[1:]]
    comp = _union_find(pairs)
    units = units[units.CRASH_ID.isin(comp)].assign(cluster_id=lambda d: d.CRASH_ID.map(comp))
    want = {}
    for cid, g in units.groupby("cluster_id"):
        crash_vins = valid[valid.CRASH_ID.isin(g.CRASH_ID)][["VIN", "CRASH_ID"]].drop_duplicates()
        linking = int((crash_vins.groupby("VIN").size() >= 2).sum())
        deaths = g.DEATH_CNT.sum(min_count=1)
        want[cid] = (g.CRASH_ID.nunique(), len(g[["CRASH_ID", "UNIT_NBR"]].drop_duplicates()),
                     None if pd.isna(deaths) else int(deaths), linking)
    got = {r.cluster_id: (r.crashes, r.units, r.deaths, r.linking_vins)
           for r in clusters.crash_cluster_summary(t).collect()}
    assert got == want


def test_salted_sketch_on_a_group_holding_a_third(spark):
    from crashframe.operators import approx_distinct_per_group

    # ids 0..299999, a third of them in one group, every value repeated twice
    ids = spark.range(300_000)
    rows = ids.unionByName(ids).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 20).cast("string")).alias("g"),
        F.col("id").alias("v"))
    exact = {r.g: r.n for r in rows.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    got = {r.g: r.approx_distinct for r in approx_distinct_per_group(rows, ["g"], F.col("v")).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.02 * n
