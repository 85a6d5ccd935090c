"""Reading CSV extracts, writing results, validating inputs, merging deliveries."""

from __future__ import annotations

import os

import pytest

from crashframe.operators import keyed
from crashframe.plans.batch import check_outputs, default_outputs, run_crash_report
from crashframe.schema import COLUMN_TYPES
from crashframe.sources.csv import read_crash_csv
from crashframe.sources.sink import round_trip_report, same_bag, write_table
from crashframe.sources.tables import CrashTables, MissingColumnsError, load_crash_tables
from crashframe.sources.validate import check_required_columns, validate_crash_inputs
from tests.builders import rows, tables


def _write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_csv_binds_by_header_and_keeps_text(spark, tmp_path):
    cols = list(COLUMN_TYPES["units"])
    header = ",".join(reversed(cols)) + ",EXTRA"
    values = {c: "" for c in cols}
    values.update({"CRASH_ID": "7", "UNIT_NBR": "2", "OWNR_ZIP": "01234", "VEH_MAKE_ID": " KORVEX ",
                   "VEH_BODY_STYL_ID": '"PASSENGER CAR, 4-DOOR"', "VEH_COLOR_ID": "NA",
                   "VIN": '"A""B"', "TOT_INJRY_CNT": "3"})
    line = ",".join(values[c] for c in reversed(cols)) + ",x"
    _write_csv(str(tmp_path / "u" / "part.csv"), header + "\n" + line + "\n")
    df = read_crash_csv(spark, str(tmp_path / "u"))
    assert df.columns[: len(cols)] == cols and df.columns[-1] == "EXTRA"
    r = df.collect()[0]
    assert (r.CRASH_ID, r.UNIT_NBR, r.TOT_INJRY_CNT, r.DEATH_CNT) == (7, 2, 3, None)
    assert (r.OWNR_ZIP, r.VEH_MAKE_ID, r.VEH_BODY_STYL_ID) == ("01234", " KORVEX ", "PASSENGER CAR, 4-DOOR")
    assert (r.VEH_COLOR_ID, r.VIN, r.VEH_MOD_ID) == ("NA", 'A"B', None)
    assert dict(df.dtypes)["CRASH_ID"] == "bigint"


def test_csv_missing_column_is_named(spark, tmp_path):
    cols = [c for c in COLUMN_TYPES["units"] if c != "VIN"]
    _write_csv(str(tmp_path / "m" / "part.csv"), ",".join(cols) + "\n" + ",".join("1" for _ in cols) + "\n")
    with pytest.raises(MissingColumnsError, match="VIN"):
        read_crash_csv(spark, str(tmp_path / "m"))


def test_formats_round_trip_and_replace(spark, tmp_path):
    # made-up texts with spaces, commas, quotes, line breaks and an empty value
    data = [(1, None), (2, ""), (3, "  padded  "), (4, 'FENCE, "OAK" ST'), (5, "two\nlines"),
            (6, "x" * 5000), (6, "x" * 5000)]
    df = spark.createDataFrame(data, "CRASH_ID bigint, DAMAGED_PROPERTY string")
    root = str(tmp_path / "out")
    for fmt in ("csv", "parquet", "json", "orc"):
        write_table(spark.range(3).toDF("other"), f"{root}/{fmt}", fmt)
    report = {r.format: r for r in round_trip_report(df, root).collect()}
    assert set(report) == {"csv", "parquet", "json", "orc"}
    for r in report.values():
        assert (r.rows_written, r.rows_read, r.same_rows) == (7, 7, True)
    with open(next((tmp_path / "out" / "csv").glob("*.csv"))) as f:
        assert f.readline().strip() == "CRASH_ID,DAMAGED_PROPERTY"


def test_same_bag_sees_multiplicity(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    assert same_bag(a, a) and not same_bag(a, b)


def test_validation_reports_nulls_and_absent_columns(spark):
    t = tables(spark, units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "VIN": None}])
    frames = {n: t.raw(n) for n in t.names}
    frames["charges"] = frames["charges"].drop("CHARGE")
    t2 = CrashTables(frames)
    got = {(r.table_name, r.column_name): (r.present, r.null_rows)
           for r in validate_crash_inputs(t2).collect()}
    assert got[("units", "VIN")] == (True, 1)
    assert got[("units", "CRASH_ID")] == (True, 0)
    assert got[("charges", "CHARGE")] == (False, None)
    with pytest.raises(MissingColumnsError, match="charges: CHARGE"):
        check_required_columns(t2)


def test_validation_counts_nulls_before_texts_become_numbers(spark, tmp_path):
    from crashframe.schema import REQUIRED_COLUMNS

    paths = {}
    for name, columns in REQUIRED_COLUMNS.items():
        paths[name] = str(tmp_path / name)
        spark.createDataFrame([("NA",) * len(columns), (None,) * len(columns)],
                              ", ".join(f"{c} string" for c in columns)).write.parquet(paths[name])
    report = validate_crash_inputs(load_crash_tables(spark, paths=paths)).collect()
    assert {r.null_rows for r in report} == {1}


def test_batch_checks_settings_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="unsupported output format"):
        check_outputs(default_outputs(str(tmp_path)), "avro")
    outputs = default_outputs(str(tmp_path / "r"))
    outputs.pop("top_speeding_makes")
    with pytest.raises(ValueError, match="top_speeding_makes"):
        check_outputs(outputs, "csv")
    assert not (tmp_path / "r").exists()


def test_batch_writes_every_result_and_reruns_identically(spark, sf0001, tmp_path):
    t = load_crash_tables(spark, sf0001)
    outputs = default_outputs(str(tmp_path / "res"))
    first = {r.analysis: r.row_count for r in
             run_crash_report(spark, t, outputs, str(tmp_path / "w1"), "csv").collect()}
    assert len(first) == 10 and first["multi_male_fatality_crashes"] == 1
    snap = spark.read.option("header", "true").csv(outputs["top_makes_driver_death_no_airbag"])
    before = rows(snap.orderBy("VEH_MAKE_ID"))
    again = {r.analysis: r.row_count for r in
             run_crash_report(spark, t, outputs, str(tmp_path / "w2"), "csv").collect()}
    assert again == first
    snap = spark.read.option("header", "true").csv(outputs["top_makes_driver_death_no_airbag"])
    assert rows(snap.orderBy("VEH_MAKE_ID")) == before


def test_analyses_agree_on_csv_and_parquet_extracts(spark, sf0001, tmp_path):
    from crashframe.plans.analyses import STANDARD_ANALYSES
    from crashframe.schema import TABLE_NAMES

    paths = {}
    for name in TABLE_NAMES:
        paths[name] = str(tmp_path / f"{name}_extract.csv")
        (spark.read.parquet(f"{sf0001}/{name}.parquet").write
         .options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                  ignoreTrailingWhiteSpace="false").csv(paths[name]))
    from_csv = load_crash_tables(spark, paths=paths, fmt="csv")
    from_parquet = load_crash_tables(spark, sf0001)
    assert dict(from_csv.raw("units").dtypes)["CRASH_ID"] == "bigint"
    for job in STANDARD_ANALYSES.values():
        assert sorted(rows(job(from_csv)), key=repr) == sorted(rows(job(from_parquet)), key=repr)


def test_csv_keeps_text_that_looks_like_null(spark, tmp_path):
    from crashframe.sources.sink import read_back, same_bag, write_table

    df = spark.createDataFrame([("\\N", 1), (None, 2), ("\\\\N", 3), ("", 4), ("a\\N", 5)], "`a.b` string, n int")
    write_table(df, str(tmp_path / "out"), "csv")
    assert same_bag(df, read_back(spark, str(tmp_path / "out"), "csv", df.schema))


def test_output_folders_must_be_apart():
    import pytest

    from crashframe.plans.batch import check_outputs, default_outputs

    outputs = default_outputs("/out")
    first, second = list(outputs)[:2]
    for path in (outputs[first] + "/", outputs[first] + "/inner", outputs[first].replace("/out", "/out//")):
        with pytest.raises(ValueError):
            check_outputs(outputs | {second: path}, "csv")
    check_outputs(outputs, "csv")


def test_columns_with_dots_and_vins_with_line_breaks(spark):
    from crashframe.functions.predicates import is_valid_vin
    from crashframe.sources.tables import bind_by_name

    df = spark.createDataFrame([("1HGCM82633A004352\n", 1), ("1HGCM82633A004352", 2)], "VIN string, `A.B` int")
    assert bind_by_name(df, "units").columns == ["VIN", "A.B"]
    assert [r[0] for r in df.select(is_valid_vin("VIN")).collect()] == [False, True]


def test_only_rows_that_may_be_repeated_are_compared_in_full(spark, capsys):
    wide = spark.range(1000).selectExpr("id", "nullif(id % 3, 0) a", "nullif(id % 2, 0) b")
    twice = wide.union(wide.where("id < 10")).union(spark.sql("SELECT 1L, NULL, 1L"))
    got = keyed.distinct_of_few_repeats(twice)
    assert same_bag(got, twice.distinct())
    got.explain()
    once = capsys.readouterr().out.partition("LeftAnti")[2].partition("HashAggregate")[0]
    assert once and "Exchange hashpartitioning" not in once
