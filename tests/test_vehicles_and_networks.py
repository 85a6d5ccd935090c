"""Jobs without a plain SQL answer, each against a direct computation on small tables."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from crashframe.plans import networks, surveillance, survival, vehicles
from tests.helpers import duck


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_mistyped_vins_are_those_of_all_pairs(spark):
    pick = random.Random(4)
    vins = {"".join(pick.choices("AB1", k=17)) for _ in range(40)}
    for vin in sorted(vins):
        at = pick.randrange(16)
        vins |= {vin[:at] + vin[at + 1:], vin[:at] + vin[at + 1] + vin[at] + vin[at + 2:], vin[:at] + "7" + vin[at + 1:], vin[:at] + "A" + vin[at:]}
    rows = [(crash, vin) for vin in sorted(vins) for crash in pick.sample(range(9), pick.randint(1, 4))]
    rows += rows[:50] + [(1, None), (1, ""), (2, "a" * 17), (3, "A" * 15), (3, "A" * 19)]
    crashes = defaultdict(set)
    for crash, vin in rows:
        crashes[vin].add(crash)
    want = {(a, b, len(crashes[a]), len(crashes[b])) for a, b in itertools.combinations(sorted(vins), 2) if one_slip(a, b)}
    got = vehicles.mistyped_vins(spark.createDataFrame(rows, "CRASH_ID bigint, VIN string")).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vehicle_counts_come_close_without_units(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    units, crashes = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("units", "crashes"))
    vehicles.monthly_vehicle_sketches(units, crashes).write.parquet(str(tmp_path / "sketches"))
    got = {tuple(r)[:4]: r.vin_estimate for r in vehicles.vehicle_counts_any_period(spark, str(tmp_path / "sketches")).collect()}
    con = duck(data_dir)
    con.execute(f"CREATE VIEW crashes AS SELECT * FROM '{data_dir}/crashes.parquet'")
    want = con.execute("""
        WITH v AS (SELECT DISTINCT STATE_ID, CNTY_ID, CAST(date_trunc('month', CRASH_TIME) AS DATE) AS m, VIN FROM units JOIN crashes USING (CRASH_ID)
                   WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}') AND CRASH_TIME IS NOT NULL),
        p AS (SELECT DISTINCT a.STATE_ID, a.CNTY_ID, a.m AS first, b.m AS last FROM (SELECT DISTINCT STATE_ID, CNTY_ID, m FROM v) a
              JOIN (SELECT DISTINCT STATE_ID, CNTY_ID, m FROM v) b
              ON a.STATE_ID IS NOT DISTINCT FROM b.STATE_ID AND a.CNTY_ID IS NOT DISTINCT FROM b.CNTY_ID AND a.m <= b.m)
        SELECT p.*, count(DISTINCT VIN) FROM p JOIN v ON v.STATE_ID IS NOT DISTINCT FROM p.STATE_ID AND v.CNTY_ID IS NOT DISTINCT FROM p.CNTY_ID
          AND v.m BETWEEN first AND last GROUP BY ALL""").fetchall()
    assert len(got) == len(want)
    assert all(abs(got[tuple(r[:4])] - r[4]) <= 0.05 * r[4] for r in want)


def test_network_scores_solve_the_equations(spark):
    pick = random.Random(6)
    rows = [(pick.randint(1, 60), pick.randint(1, 45)) for _ in range(120)] + [(100, d) for d in range(20, 60)] + [(200, 900), (200, 901), (201, 902)]
    members = defaultdict(set)
    for crash, driver in rows:
        members[crash].add(driver)
    weight: dict = defaultdict(lambda: defaultdict(int))
    for drivers in members.values():
        for a, b in itertools.permutations(drivers, 2):
            weight[a][b] += 1
    names = sorted(weight)
    matrix = np.array([[weight[e].get(d, 0) / sum(weight[e].values()) for e in names] for d in names])
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, np.full(len(names), 0.15))
    got = networks.driver_crash_network(spark.createDataFrame(rows + rows[:30] + [(7, None)], "CRASH_ID bigint, DRIVER_ID bigint")).collect()
    assert sorted(r.DRIVER_ID for r in got) == names
    for r in got:
        assert r.linked_drivers == len(weight[r.DRIVER_ID])
        assert r.shared_crashes == sum(len(m) > 1 and r.DRIVER_ID in m for m in members.values())
        assert math.isclose(r.score, scores[names.index(r.DRIVER_ID)], rel_tol=0.002)


def test_a_driver_among_drivers_of_one_crash_is_solved_exactly(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 12)]
    got = {r.DRIVER_ID: r.score for r in networks.driver_crash_network(spark.createDataFrame(rows, "CRASH_ID bigint, DRIVER_ID bigint")).collect()}
    middle = 0.405 / 0.555
    want = {10: 2 * middle, 11: 0.15 + 0.85 * middle, 12: 0.15 + 0.85 * middle}
    assert got.keys() == want.keys() and all(math.isclose(got[d], want[d], rel_tol=1e-12) for d in want)


def test_protection_minimises_the_matched_likelihood(spark):
    pick = random.Random(8)
    rows, vehicles_seen = [], []
    for crash in range(400):
        people = [(pick.random() < 0.4, pick.random() < 0.3, number > 0) for number in range(pick.randint(1, 5))]
        dead = [int(pick.random() < (0.5 if p[0] else 0.2)) for p in people]
        vehicles_seen.append((np.array(people, float), dead))
        rows += [(crash, 1, n, d, "NONE" if p[0] else "BELT", "NOT WORN" if p[1] else None, "PASSENGER/OCCUPANT" if p[2] else "DRIVER")
                 for n, (p, d) in enumerate(zip(people, dead))]
    rows += rows[:99] + [(0, 1, 50, 1, "NONE", None, "DRIVER"), (0, 1, 50, 0, "NONE", None, "DRIVER"), (1, 1, 51, None, "NONE", None, "DRIVER")]
    schema = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, DEATH_CNT int, PRSN_REST_ID string, PRSN_HELMET_ID string, PRSN_TYPE_ID string"
    got = {r.factor: r for r in survival.same_vehicle_protection(spark.createDataFrame(rows, schema)).collect()}

    def cost(b):
        total = 0.05 * b @ b
        for x, dead in vehicles_seen:
            sets = [sum(x[i] @ b for i in s) for s in itertools.combinations(range(len(x)), sum(dead))]
            total += math.log(sum(map(math.exp, sets))) - sum(x[i] @ b for i, d in enumerate(dead) if d)
        return total

    found = np.log([got[f].odds_ratio for f in ("unbelted", "no_helmet", "passenger")])
    steps = [step * 0.0005 for step in np.vstack([np.eye(3), -np.eye(3)])]
    assert all(cost(found) < cost(found + step) for step in steps)  # convex, so this is the minimum, within 0.05%
    for place, factor in enumerate(("unbelted", "no_helmet", "passenger")):
        assert got[factor].groups == sum(0 < sum(d) < len(d) and np.ptp(x[:, place]) > 0 for x, d in vehicles_seen)


def test_bursts_are_the_highest_of_all_windows(spark):
    pick = random.Random(9)
    start = datetime(2024, 1, 1)
    rows = [(start + timedelta(days=pick.randrange(70)), pick.choice((0, 1, 2, 5)) * 20_000 + 7, pick.choice((-1, 0, 1)) * 20_000 + 7) for _ in range(300)]
    rows += [(start + timedelta(days=29, hours=i % 24), 20_010, 20_010) for i in range(25)]  # the burst
    odd = [(None, 1, 1), (start, None, 1), (start, 0, 0)]
    got = {r.week: r for r in surveillance.crash_bursts(spark.createDataFrame(rows + odd, "CRASH_TIME timestamp_ntz, X_M int, Y_M int"), shuffles=99).collect()}
    cells = [((t - start).days // 7, x // 20_000, y // 20_000) for t, x, y in rows]
    total, best = len(cells), {}
    for week, x, y, size, weeks in itertools.product(range(10), range(-3, 6), range(-4, 2), (1, 2, 3), (1, 2, 3, 4)):
        inside = [c[0] for c in cells if x <= c[1] < x + size and y <= c[2] < y + size]
        held = sum(week <= w < week + weeks for w in inside)
        expected = len(inside) * sum(week <= c[0] < week + weeks for c in cells) / total
        if held > expected > 0:
            score = held * math.log(held / expected) + ((total - held) * math.log((total - held) / (total - expected)) if held < total else 0)
            best[week] = max(best.get(week, 0), score)
    assert {(start + timedelta(weeks=w)).date(): round(s, 6) for w, s in best.items()} == {w: round(r.score, 6) for w, r in got.items()}
    burst = max(got.values(), key=lambda r: r.score)
    assert (burst.week, burst.square_x, burst.square_y, burst.p_value) == (datetime(2024, 1, 29).date(), 1, 1, 0.01)
    assert sorted(r.p_value for r in got.values())[3] > 0.05


def test_periods_are_the_cheapest_of_all(spark):
    random_ = np.random.default_rng(3)
    days = np.array([31, 29, 31, 30, 31, 30, 31, 31, 30, 31])
    for _ in range(20):
        series = random_.poisson(np.repeat(random_.choice((0, 2, 5, 60), 2), 5))

        def cost(periods):
            total = 0.0
            for a, b in periods:
                rate = series[a:b].sum() / days[a:b].sum()
                total += 6 + 2 * sum(y * math.log(y / (rate * d)) for y, d in zip(series[a:b], days[a:b]) if y)
            return total

        every = [list(itertools.pairwise((0, *cuts, 10))) for n in range(10) for cuts in itertools.combinations(range(1, 10), n)]
        assert math.isclose(cost(surveillance.steady_periods(series, days, 6)), min(map(cost, every)), abs_tol=1e-9)


def test_levels_cover_all_months(spark, odd):
    crashes = spark.read.parquet(f"{odd}/crashes.parquet")
    periods = surveillance.crash_level_changes(crashes).toPandas()
    assert periods["crashes"].sum() == crashes.where("CRASH_TIME IS NOT NULL").count()
    for _, county in periods.groupby(["STATE_ID", "CNTY_ID"], dropna=False):
        county = county.sort_values("first_month")
        assert county["first_month"].min() == periods["first_month"].min() and county["last_month"].max() == periods["last_month"].max()
