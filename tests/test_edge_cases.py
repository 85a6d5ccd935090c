"""Edge cases of the ten standard analyses, on rows built by each test."""

from __future__ import annotations

from crashframe.plans import analyses as an
from tests.builders import one, rows, tables

MALE_DEAD = {"PRSN_GNDR_ID": "MALE", "DEATH_CNT": 1}


def test_more_than_two_dead_males_per_crash(spark):
    persons = ([{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": i, **MALE_DEAD} for i in range(3)]
               + [{"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": i, **MALE_DEAD} for i in range(2)])
    assert one(an.multi_male_fatality_crashes(tables(spark, persons=persons))) == (1,)


def test_identical_person_rows_count_once(spark):
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, **MALE_DEAD}] * 3
    assert one(an.multi_male_fatality_crashes(tables(spark, persons=persons))) == (0,)


def test_death_count_must_be_exactly_one(spark):
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": i, "PRSN_GNDR_ID": "MALE", "DEATH_CNT": d}
               for i, d in enumerate([3, 2, None, 1])]
    assert one(an.multi_male_fatality_crashes(tables(spark, persons=persons))) == (0,)


def test_two_wheelers_exact_styles_and_distinct_vins(spark):
    units = [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "VIN": "a"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "VIN": "a"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "MOTORCYCLE", "VIN": None},
        {"CRASH_ID": 4, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "POLICE MOTORCYCLE", "VIN": "b"},
        {"CRASH_ID": 5, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "motorcycle", "VIN": "c"},
    ]
    assert one(an.two_wheeler_count(tables(spark, units=units))) == (2,)


def _driver(crash, unit, **kw):
    base = {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
            "PRSN_AIRBAG_ID": "NOT DEPLOYED", "DEATH_CNT": 1}
    return {**base, **kw}


def test_airbag_query_uses_the_persons_death_count(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "SEDAN CAR", "VEH_MAKE_ID": "M",
              "VIN": "v", "DEATH_CNT": 1}]
    t = tables(spark, units=units, persons=[_driver(1, 1, DEATH_CNT=0)])
    assert rows(an.top_makes_driver_death_no_airbag(t)) == []


def test_make_whose_vins_are_null_counts_zero(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "CARGO VAN", "VEH_MAKE_ID": "M",
              "VIN": None}]
    t = tables(spark, units=units, persons=[_driver(1, 1)])
    assert rows(an.top_makes_driver_death_no_airbag(t)) == [("M", 0)]


def test_top_makes_ties_by_make_with_null_first(spark):
    units, persons = [], []
    for i, make in enumerate([None, "B", "A", "C", "D", "E"]):
        units.append({"CRASH_ID": i, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "POLICE CAR/TRUCK",
                      "VEH_MAKE_ID": make, "VIN": f"v{i}"})
        persons.append(_driver(i, 1, PRSN_TYPE_ID="DRIVER OF MOTORCYCLE TYPE VEHICLE"))
    got = rows(an.top_makes_driver_death_no_airbag(tables(spark, units=units, persons=persons)))
    assert got == [(None, 1), ("A", 1), ("B", 1), ("C", 1), ("D", 1)]


def test_hit_and_run_needs_a_licence_class(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "a"},
             {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_HNR_FL": "Y", "VIN": "b"},
             {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_HNR_FL": "N", "VIN": "c"}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
                "DRVR_LIC_CLS_ID": "CLASS Z"},
               {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_TYPE_ID": "DRIVER",
                "DRVR_LIC_CLS_ID": "CLASS A"},
               {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
                "DRVR_LIC_CLS_ID": "UNLICENSED"},
               {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_TYPE_ID": "DRIVER",
                "DRVR_LIC_CLS_ID": "CLASS A"}]
    assert one(an.licensed_hit_and_run_count(tables(spark, units=units, persons=persons))) == (1,)


def test_state_without_females_needs_person_rows(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "S1"},
             {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "S0"},
             {"CRASH_ID": 3, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "S0"},
             {"CRASH_ID": 4, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "S2"}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": None},
               {"CRASH_ID": 4, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE"},
               {"CRASH_ID": 4, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_GNDR_ID": "FEMALE"}]
    got = rows(an.top_state_without_females(tables(spark, units=units, persons=persons)))
    assert got == [("S1", 1)]


def test_state_is_taken_from_the_lowest_unit(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 2, "VEH_LIC_STATE_ID": "S1"},
             {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_LIC_STATE_ID": "S9"}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE"}]
    assert rows(an.top_state_without_females(tables(spark, units=units, persons=persons))) == [("S9", 1)]


def test_casualty_rank_slice_null_addition_and_ties(spark):
    data = [("A", 9, 0), ("B", 8, 0), ("C", 7, 0), ("D", 7, 0), ("E", None, 99)]
    units = [{"CRASH_ID": i, "UNIT_NBR": 1, "VEH_MAKE_ID": m, "TOT_INJRY_CNT": a, "DEATH_CNT": b}
             for i, (m, a, b) in enumerate(data)]
    got = rows(an.makes_ranked_by_casualties(tables(spark, units=units)))
    assert got == [("C", 7, 3), ("D", 7, 4), ("E", None, 5)]


def test_ethnicity_ranking_drops_placeholders_and_breaks_ties(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"},
             {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": None}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": i, "PRSN_ETHNICITY_ID": e}
               for i, e in enumerate(["NA", "NA", None, None, "Y", "X"])]
    persons.append({"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "Z"})
    got = rows(an.top_ethnicity_by_body_style(tables(spark, units=units, persons=persons)))
    assert got == [("VAN", "X")]


def test_ethnicity_counts_every_pair(spark):
    # an amended unit row doubles the pairs of its persons
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN", "VIN": "old"},
             {"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN", "VIN": "new"},
             {"CRASH_ID": 2, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "VAN"}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "B"},
               {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_ETHNICITY_ID": "A"},
               {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 2, "PRSN_ETHNICITY_ID": "A"},
               {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 3, "PRSN_ETHNICITY_ID": "B"}]
    t = tables(spark, units=units, persons=persons)
    assert rows(an.top_ethnicity_by_body_style(t, keep_count=True)) == [("VAN", "B", 3)]


def test_alcohol_zip_credits_lowest_unit(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": u, "VEH_BODY_STYL_ID": "SEDAN CAR",
              "CONTRIB_FACTR_2_ID": "UNDER INFLUENCE - ALCOHOL"} for u in (1, 2, 3)]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": None},
               {"CRASH_ID": 1, "UNIT_NBR": 2, "PRSN_NBR": 1, "DRVR_ZIP": "02000"},
               {"CRASH_ID": 1, "UNIT_NBR": 3, "PRSN_NBR": 1, "DRVR_ZIP": "01000"}]
    assert rows(an.top_alcohol_zip_codes(tables(spark, units=units, persons=persons))) == [("02000",)]


def test_alcohol_match_is_case_sensitive(spark):
    units = [{"CRASH_ID": 1, "UNIT_NBR": 1, "VEH_BODY_STYL_ID": "SEDAN CAR",
              "CONTRIB_FACTR_1_ID": "under influence - alcohol", "CONTRIB_FACTR_P1_ID": "HAD BEEN DRINKING"}]
    persons = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_ZIP": "01000"}]
    assert rows(an.top_alcohol_zip_codes(tables(spark, units=units, persons=persons))) == []


def test_no_property_damage_any_none_row_counts(spark):
    car = {"UNIT_NBR": 1, "VEH_DMAG_SCL_1_ID": "DAMAGED 5", "FIN_RESP_TYPE_ID": "LIABILITY INSURANCE",
           "VEH_BODY_STYL_ID": "SEDAN CAR"}
    units = [{"CRASH_ID": c, **car} for c in range(1, 9)]
    damages = [{"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"},
               {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
               {"CRASH_ID": 4, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 4, "DAMAGED_PROPERTY": "FENCE"},
               {"CRASH_ID": 5, "DAMAGED_PROPERTY": "FENCE"},
               {"CRASH_ID": 6, "DAMAGED_PROPERTY": "NONE1"},
               {"CRASH_ID": 7, "DAMAGED_PROPERTY": "NONE "},
               {"CRASH_ID": 8, "DAMAGED_PROPERTY": "none"}]
    assert one(an.severe_insured_no_property_damage(tables(spark, units=units, damages=damages))) == (4,)


def _speeding_unit(crash, make, state, color="RED"):
    return {"CRASH_ID": crash, "UNIT_NBR": 1, "VEH_MAKE_ID": make, "VEH_LIC_STATE_ID": state,
            "VEH_COLOR_ID": color}


def _licensed(crash):
    return {"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": 1, "DRVR_LIC_TYPE_ID": "DRIVER LICENSE"}


def _charge(crash, text="SPEEDING", nbr=1):
    return {"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": nbr, "CHARGE": text}


def test_speeding_states_exclude_integers_and_null_never_matches(spark):
    units = [_speeding_unit(1, "A", "TX"), _speeding_unit(2, "B", "98"),
             _speeding_unit(3, "C", None), _speeding_unit(4, "D", "NA")]
    t = tables(spark, units=units, persons=[_licensed(c) for c in range(1, 5)],
               charges=[_charge(c) for c in range(1, 5)])
    assert sorted(rows(an.top_speeding_makes(t))) == [("A",), ("D",)]


def test_speeding_counts_units_not_charges(spark):
    units = [_speeding_unit(1, "A", "TX"), _speeding_unit(2, "B", "TX"), _speeding_unit(3, "B", "TX")]
    charges = [_charge(1, nbr=n) for n in (1, 2, 3)] + [_charge(2), _charge(3)]
    t = tables(spark, units=units, persons=[_licensed(c) for c in range(1, 4)], charges=charges)
    assert rows(an.top_speeding_makes(t, keep_count=True)) == [("B", 2), ("A", 1)]


def test_empty_tables(spark):
    t = tables(spark)
    for job in (an.multi_male_fatality_crashes, an.two_wheeler_count,
                an.licensed_hit_and_run_count, an.severe_insured_no_property_damage):
        assert one(job(t)) == (0,)
    for job in (an.top_makes_driver_death_no_airbag, an.top_state_without_females,
                an.makes_ranked_by_casualties, an.top_ethnicity_by_body_style,
                an.top_alcohol_zip_codes, an.top_speeding_makes):
        assert rows(job(t)) == []


def test_quality_jobs_take_any_column_name(spark):
    from crashframe.plans import quality
    from crashframe.sources.tables import CrashTables

    t = tables(spark, units=[{"CRASH_ID": 1, "UNIT_NBR": 1, "VIN": "x"}])
    frames = {name: t.raw(name) for name in t.names}
    frames["units"] = frames["units"].selectExpr("*", "explode(array('NA', 'it''s')) AS `A.'B`")
    profile = {r.column_name: r for r in quality.placeholder_profile(CrashTables(frames)).where("table_name = 'units'").collect()}
    assert profile["A.'B"].na_rows == 1
    assert [r.differing_columns for r in quality.unit_version_conflicts(CrashTables(frames)).collect()] == [["A.'B"]]


def test_distinct_rows_keep_their_number_with_few_columns(spark):
    rows = [{"CRASH_ID": 1, "VIN": "a"}, {"CRASH_ID": 1, "VIN": "a"}, {"CRASH_ID": 1, "VEH_MOD_ID": "a"}, {"CRASH_ID": 1, "VEH_COLOR_ID": "a"}]
    assert tables(spark, units=rows).distinct("units", ["CRASH_ID"]).count() == 3
