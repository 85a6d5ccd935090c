"""Places, factors and deliveries against their SQL, and their edge cases."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashframe import queries
from crashframe.plans import batch, delivery, factors, places
from crashframe.schema import TABLE_NAMES
from crashframe.sources.inference import read_csv
from tests.builders import tables
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("name, sql", [
    ("crash_hotspots", places.CRASH_HOTSPOTS_SQL),
    ("secondary_crashes", places.SECONDARY_CRASHES_SQL),
    ("fatal_factor_combinations", factors.FATAL_FACTOR_COMBINATIONS_SQL),
    ("clean_crash_tables", delivery.CLEAN_CRASH_TABLES_SQL),
    ("crash_documents", delivery.CRASH_DOCUMENTS_SQL),
    ("public_person_release", delivery.PUBLIC_PERSON_GROUPS_SQL),
    ("wildcard_text_search", delivery.WILDCARD_TEXT_SEARCH_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    con.execute(f"CREATE VIEW crashes AS SELECT * FROM read_parquet('{data_dir}/crashes.parquet')")
    assert_same_rows(getattr(queries, name)(spark, data_dir), sql, con)


def test_odds_minimise_the_penalised_likelihood(spark, sf001):
    got = {r.factor: r for r in queries.adjusted_fatality_odds(spark, sf001).collect()}
    flags = ", ".join(f"coalesce({c} = '{text}', false)::INT" for c, text in factors.CIRCUMSTANCES.values())
    data = duck(sf001).execute(f"SELECT DEATH_CNT, 1, {flags}, PRSN_AGE / 10 FROM (SELECT DISTINCT * FROM persons) "
                               "WHERE DEATH_CNT IN (0, 1) AND PRSN_AGE BETWEEN 0 AND 120").df().to_numpy(dtype=float)
    y, x = data[:, 0], data[:, 1:]
    penalty = np.diag([0.0] + [0.0001] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    for i, name in enumerate([*factors.CIRCUMSTANCES, "age_decades"], start=1):
        assert got[name].odds_ratio == pytest.approx(np.exp(w[i]), rel=1e-3)
        assert got[name].exposed == (x[:, i] > 0).sum()


def test_empty_tables_give_no_rows(spark, sf0001):
    none = tables(spark)
    assert factors.adjusted_fatality_odds(none.raw("persons")).count() == 0
    assert factors.fatal_factor_combinations(none.raw("units")).count() == 0
    crashes = spark.read.parquet(f"{sf0001}/crashes.parquet").limit(0)
    assert places.crash_hotspots(crashes).count() == places.secondary_crashes(crashes).count() == 0


def test_released_records_add_up_to_their_groups(spark, sf0001):
    groups = delivery.public_person_groups(spark.read.parquet(f"{sf0001}/persons.parquet"))
    records = delivery.public_person_records(groups, piece=7)
    assert records.columns == [*delivery.RELEASED, "killed"]
    counted = records.groupBy(*delivery.RELEASED).agg({"*": "count"}).withColumnRenamed("count(1)", "persons")
    assert counted.exceptAll(groups.drop("killed")).isEmpty()
    assert counted.count() == groups.count()


def test_csv_types_and_their_switches(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d,e,f\n007,3000000000,1e3,2024-01-31 00:00:00,NA,\n-1,,2,,5,\n")
    typed = read_csv(spark, str(tmp_path))
    assert [t for _, t in typed.dtypes] == ["int", "bigint", "double", "timestamp_ntz", "string", "string"]
    assert typed.first().a == 7
    plain = read_csv(spark, str(tmp_path), header=False, infer_types=False)
    assert plain.columns[0] == "_c0" and {t for _, t in plain.dtypes} == {"string"} and plain.count() == 3


def test_missing_input_stops_the_report(spark, tmp_path):
    settings = {"inputs": {t: str(tmp_path / t) for t in TABLE_NAMES}, "outputs": batch.default_outputs(str(tmp_path / "out"))}
    (tmp_path / "report.json").write_text(json.dumps(settings))
    with pytest.raises(FileNotFoundError, match="units"):
        batch.report_from_settings(spark, str(tmp_path / "report.json"), str(tmp_path / "work"))
    assert not (tmp_path / "out").exists() and not (tmp_path / "work").exists()


def test_places_are_compared_in_two_wide_cells_each_way(spark):
    """Whatever lies within 50 metres is in one of them."""
    near = spark.range(-120, 121).withColumn("cell", places._reached("id", 50)).groupBy("id").agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    for r in near.collect():
        assert r.cells == [(r.id - 50) // 100, (r.id + 50) // 100] and len(set(r.cells)) == 2
