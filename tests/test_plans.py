"""Plan shape: built-in expressions only, no cartesian products, pushdown and pruning."""

from __future__ import annotations

import pytest

from crashframe.operators.keyed import distinct_rows
from crashframe.plans.vehicles import mistyped_vins
from crashframe.plans.versions import latest_per_key
from crashframe.sources.tables import CrashTables, load_crash_tables
from tests.helpers import rows
from tests.test_oracles import PAIRS

AS_DELIVERED = {"load_report", "placeholder_profile"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_no_python_and_no_cartesian(spark, sf0001, job, sql):
    plan = _plan(job(load_crash_tables(spark, sf0001)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from crashframe.plans import analyses

    t = load_crash_tables(spark, sf0001)
    plan = _formatted(analyses.two_wheeler_count(t))
    assert "ReadSchema: struct<VIN:string,VEH_BODY_STYL_ID:string>" in plan
    assert "PushedFilters: [In(VEH_BODY_STYL_ID" in plan
    plan = _formatted(analyses.top_makes_driver_death_no_airbag(t))
    assert "EqualTo(PRSN_AIRBAG_ID,NOT DEPLOYED)" in plan and "EqualTo(DEATH_CNT,1)" in plan


def test_building_a_job_starts_no_spark_job(spark, sf0001):
    from crashframe.plans import analyses

    tracker = spark.sparkContext.statusTracker()
    t = load_crash_tables(spark, sf0001)
    for name in t.names:
        t.raw(name)  # binding reads each file's footer for its schema
    spark.sparkContext.setJobGroup("build-only", "plans are lazy")
    for job in analyses.STANDARD_ANALYSES.values():
        job(t)
    assert tracker.getJobIdsForGroup("build-only") == []
    spark.sparkContext.setJobGroup("other", "")


@pytest.fixture(scope="module")
def doubled(spark, sf0001):
    t = load_crash_tables(spark, sf0001)
    frames = {n: t.raw(n).unionByName(t.raw(n)).repartition(5) for n in t.names}
    return t, CrashTables(frames)


@pytest.mark.parametrize("job,sql", [p for p in PAIRS if p.id not in AS_DELIVERED])
def test_repeats_and_partitioning_change_nothing(doubled, job, sql):
    base, twice = doubled
    assert rows(job(twice).toPandas()) == rows(job(base).toPandas())


def test_deduplication_combines_copies_before_the_shuffle(spark, sf0001):
    t = load_crash_tables(spark, sf0001)
    plan = _formatted(t.distinct("units"))
    physical = plan.split("\n\n")[0]
    lines = [ln.strip(" +-:") for ln in physical.splitlines()]
    exchange = next(i for i, ln in enumerate(lines) if ln.startswith("Exchange"))
    below = lines[exchange + 1:]
    assert any(ln.startswith("HashAggregate") for ln in below)


def test_declared_inputs_match_the_tables_each_analysis_reads(spark, sf0001):
    from crashframe.plans.analyses import ANALYSIS_INPUTS, STANDARD_ANALYSES

    base = load_crash_tables(spark, sf0001)

    class Recording(CrashTables):
        def __init__(self):
            super().__init__({n: base.raw(n) for n in base.names})
            self.seen = set()

        def raw(self, name):
            self.seen.add(name)
            return super().raw(name)

    assert set(ANALYSIS_INPUTS) == set(STANDARD_ANALYSES)
    for name, job in STANDARD_ANALYSES.items():
        t = Recording()
        job(t)
        assert t.seen == set(ANALYSIS_INPUTS[name]), name


def test_speeding_makes_aggregate_units_and_charges_once(spark, sf001):
    from crashframe.plans import analyses

    df = analyses.top_speeding_makes(load_crash_tables(spark, sf001))
    df.collect()
    final = _formatted(df).split("== Initial Plan ==")[0].split("\n\n")[0]
    scans = [line for line in final.splitlines() if "Scan parquet" in line]
    assert len(scans) == 4, final  # units for the top lists, units to qualify, charges, persons


def _before_shuffle(df) -> str:
    """The part of a plan that runs where the rows are read."""
    plan = _plan(df)
    return plan[plan.rindex("Exchange"):]


def test_rows_are_dealt_out_before_they_are_compared(spark, sf0001):
    units = load_crash_tables(spark, sf0001).raw("units")
    for df in (distinct_rows(units), latest_per_key(units, ["CRASH_ID"], "VIN")):
        assert "Aggregate" not in _before_shuffle(df) and "Sort" not in _before_shuffle(df)


def test_numbers_are_gathered_only_after_the_shuffle(spark, sf0001):
    plan = _plan(mistyped_vins(spark.read.parquet(f"{sf0001}/units.parquet").select("CRASH_ID", "VIN")))
    assert "Aggregate" not in plan[plan.index("hashpartitioning(entry"):].split("Generate")[0]
