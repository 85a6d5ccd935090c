"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler or the command line calls.  Each one
binds the crash tables found in ``data_dir`` (``<name>.parquet``) and returns
the lazy result of one job; the job itself lives in ``crashframe.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashframe.plans import (
    aggregates,
    analyses,
    batch,
    clusters,
    delivery,
    estimates,
    factors,
    histories,
    map_store,
    networks,
    places,
    profiles,
    quality,
    rates,
    relations,
    risk_model,
    surveillance,
    survival,
    vehicles,
    versions,
)
from crashframe.session import new_work_dir
from crashframe.sources import validate
from crashframe.sources.tables import load_crash_tables as bind_tables


def multi_male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes in which more than two male persons were killed."""
    return analyses.multi_male_fatality_crashes(bind_tables(spark, data_dir))


def two_wheeler_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct two-wheeler vehicles among crash units."""
    return analyses.two_wheeler_count(bind_tables(spark, data_dir))


def top_makes_driver_death_no_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes of cars whose driver died while the airbag did not deploy."""
    return analyses.top_makes_driver_death_no_airbag(bind_tables(spark, data_dir))


def licensed_hit_and_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hit-and-run vehicles whose driver holds a licence class."""
    return analyses.licensed_hit_and_run_count(bind_tables(spark, data_dir))


def top_state_without_females(spark: SparkSession, data_dir: str) -> DataFrame:
    """State with the most crashes that have persons but no female person."""
    return analyses.top_state_without_females(bind_tables(spark, data_dir))


def makes_ranked_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked third to fifth by injuries plus deaths."""
    return analyses.makes_ranked_by_casualties(bind_tables(spark, data_dir))


def top_ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent ethnicity for each body style."""
    return analyses.top_ethnicity_by_body_style(bind_tables(spark, data_dir))


def top_alcohol_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five driver ZIP codes in alcohol-related car crashes."""
    return analyses.top_alcohol_zip_codes(bind_tables(spark, data_dir))


def severe_insured_no_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with a badly damaged insured car and no property damage."""
    return analyses.severe_insured_no_property_damage(bind_tables(spark, data_dir))


def top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes of speeding-charged units with licensed drivers."""
    return analyses.top_speeding_makes(bind_tables(spark, data_dir))


def crashes_without_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes that have person records, none of them female."""
    return analyses.crashes_without_female(bind_tables(spark, data_dir))


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of units, all columns unchanged."""
    return aggregates.distinct_units(bind_tables(spark, data_dir))


def one_row_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit with make, colour, state and injuries from one row."""
    return aggregates.one_row_per_unit(bind_tables(spark, data_dir))


def units_by_make_and_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unit rows per make and body style."""
    return aggregates.units_by_make_and_style(bind_tables(spark, data_dir))


def injuries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries and deaths of units per registration state."""
    return aggregates.injuries_by_state(bind_tables(spark, data_dir))


def females_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female person rows and all person rows per crash."""
    return aggregates.females_per_crash(bind_tables(spark, data_dir))


def crashes_with_many_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with five or more distinct units."""
    return aggregates.crashes_with_many_units(bind_tables(spark, data_dir))


def distinct_vin_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct VINs over all units."""
    return aggregates.distinct_vin_count(bind_tables(spark, data_dir))


def distinct_vins_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct VINs per make."""
    return aggregates.distinct_vins_per_make(bind_tables(spark, data_dir))


def state_death_rank_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """States numbered one to ten by unit deaths."""
    return aggregates.state_death_rank_slice(bind_tables(spark, data_dir))


def top_make_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent make within each state."""
    return aggregates.top_make_per_state(bind_tables(spark, data_dir))


def top_charge_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent exact charge texts."""
    return aggregates.top_charge_texts(bind_tables(spark, data_dir))


def most_common_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent colour code."""
    return aggregates.most_common_color(bind_tables(spark, data_dir))


def units_in_top_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose colour is among the ten with most units."""
    return aggregates.units_in_top_colors(bind_tables(spark, data_dir))


def non_numeric_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per state, leaving out integer-coded states."""
    return aggregates.non_numeric_state_counts(bind_tables(spark, data_dir))


def crashes_without_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with no damages row or an explicit none."""
    return relations.crashes_without_property_damage(bind_tables(spark, data_dir))


def person_unit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons joined to their units, with both death counts."""
    return relations.person_unit_pairs(bind_tables(spark, data_dir))


def units_with_damage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with each damaged-property row of their crash."""
    return relations.units_with_damage_rows(bind_tables(spark, data_dir))


def speeding_charge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding charges with the persons and units of the charged unit."""
    return relations.speeding_charge_rows(bind_tables(spark, data_dir))


def alcohol_factor_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows with alcohol as a contributing factor."""
    return relations.alcohol_factor_units(bind_tables(spark, data_dir))


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per crash."""
    return profiles.crash_summary(bind_tables(spark, data_dir))


def make_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make: units, vehicles, deaths, injuries, hit-and-run and alcohol units."""
    return profiles.make_safety_profile(bind_tables(spark, data_dir))


def state_crash_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: crashes, units, deaths and hit-and-run share."""
    return profiles.state_crash_profile(bind_tables(spark, data_dir))


def hit_and_run_rate_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each make's units flagged hit and run."""
    return profiles.hit_and_run_rate_by_make(bind_tables(spark, data_dir))


def alcohol_crash_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the share of alcohol-related crashes."""
    return profiles.alcohol_crash_share_by_state(bind_tables(spark, data_dir))


def uninsured_severe_damage_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make, severely damaged units and the uninsured among them."""
    return profiles.uninsured_severe_damage_by_make(bind_tables(spark, data_dir))


def fatal_crashes_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal crashes and deaths by number of units."""
    return profiles.fatal_crashes_by_size(bind_tables(spark, data_dir))


def licence_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers licensed in another state than their vehicle, per state pair."""
    return profiles.licence_state_mismatch(bind_tables(spark, data_dir))


def charge_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges and charged units per offence category."""
    return profiles.charge_category_counts(bind_tables(spark, data_dir))


def helmet_use_motorcycle_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle riders and deaths by helmet use."""
    return rates.helmet_use_motorcycle_deaths(bind_tables(spark, data_dir))


def restraint_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and deaths by restraint use."""
    return rates.restraint_fatality_rates(bind_tables(spark, data_dir))


def age_band_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and deaths by ten-year age band."""
    return rates.age_band_fatality_rates(bind_tables(spark, data_dir))


def deaths_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per calendar month of the time of death."""
    return rates.deaths_by_month(bind_tables(spark, data_dir))


def licensed_driver_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers and charged drivers per licence type."""
    return rates.licensed_driver_charges(bind_tables(spark, data_dir))


def restriction_charge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and charged units per licence restriction."""
    return rates.restriction_charge_rates(bind_tables(spark, data_dir))


def commercial_endorsement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commercial units and deaths per endorsement."""
    return rates.commercial_endorsement_outcomes(bind_tables(spark, data_dir))


def repeat_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid VINs that appear in more than one crash."""
    return quality.repeat_vehicles(bind_tables(spark, data_dir))


def unit_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units reported more than once with differing values."""
    return quality.unit_version_conflicts(bind_tables(spark, data_dir))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependent rows whose unit or crash is missing from units."""
    return quality.orphan_child_rows(bind_tables(spark, data_dir))


def placeholder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, placeholders, blanks and irregular text per text column."""
    return quality.placeholder_profile(bind_tables(spark, data_dir))


def load_crash_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and distinct rows kept per table."""
    return quality.load_report(bind_tables(spark, data_dir))


def validate_crash_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and null counts of every column the ten analyses read."""
    return validate.validate_crash_inputs(bind_tables(spark, data_dir))


def crash_report_batch(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the ten analyses once and write each result below the shared work folder."""
    work = new_work_dir(spark, "crash-report")
    return batch.run_crash_report(spark, bind_tables(spark, data_dir),
                                  batch.default_outputs(f"{work}/results"), work, fmt)


def approx_distinct_vins_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per make."""
    return estimates.approx_distinct_vins_by_make(bind_tables(spark, data_dir))


def approx_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent makes with estimated unit counts."""
    return estimates.approx_top_makes(bind_tables(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per injury severity."""
    return estimates.approx_age_quantiles(bind_tables(spark, data_dir))


def vehicle_crash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash clusters linked through shared vehicles."""
    return clusters.vehicle_crash_clusters(bind_tables(spark, data_dir))


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out persons scored by a learned fatality-risk model."""
    return risk_model.fatality_risk_model(bind_tables(spark, data_dir))


def unit_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every unit: the first extract with all later amendments applied."""
    amendments = spark.read.parquet(f"{data_dir.rstrip('/')}/unit_amendments.parquet")
    return versions.unit_latest_version(bind_tables(spark, data_dir).raw("units"), amendments,
                                        new_work_dir(spark, "unit-versions"))


def contributing_factor_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, fatal units and fatality rate per contributing factor."""
    return profiles.contributing_factor_fatality(bind_tables(spark, data_dir))


def crash_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, units, deaths and linking vehicles of each vehicle-linked crash cluster."""
    return clusters.crash_cluster_summary(bind_tables(spark, data_dir))


def driver_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers charged in more than one crash."""
    tables = bind_tables(spark, data_dir)
    driver_ids = spark.read.parquet(f"{data_dir.rstrip('/')}/driver_ids.parquet")
    return histories.driver_repeat_offenders(driver_ids, tables.raw("charges"), tables.raw("persons"))


def county_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per county and month, with the change from a year earlier."""
    return histories.county_crash_trend(_crashes(spark, data_dir))


def _crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/crashes.parquet")


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas where crashes pile up."""
    return places.crash_hotspots(_crashes(spark, data_dir))


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes that followed shortly after and close to an earlier one."""
    return places.secondary_crashes(_crashes(spark, data_dir))


def fatal_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing factors that occur together, and how often such crashes are fatal."""
    return factors.fatal_factor_combinations(bind_tables(spark, data_dir).raw("units"))


def adjusted_fatality_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of being killed for each circumstance, the others held equal."""
    return factors.adjusted_fatality_odds(bind_tables(spark, data_dir).distinct("persons"))


def clean_crash_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean tables below the shared work folder and count their rows."""
    return delivery.clean_crash_tables(bind_tables(spark, data_dir), new_work_dir(spark, "clean-tables"))


def crash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON record per crash below the shared work folder."""
    documents = delivery.crash_documents(_crashes(spark, data_dir), bind_tables(spark, data_dir))
    return delivery.write_documents(documents, new_work_dir(spark, "crash-documents"))


def public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write person records fit for publication below the shared work folder; returns their groups."""
    work = new_work_dir(spark, "public-persons")
    delivery.public_person_groups(bind_tables(spark, data_dir).raw("persons")).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    delivery.public_person_records(groups).write.parquet(f"{work}/records")
    return groups


def wildcard_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and texts that match the standard search patterns."""
    return delivery.wildcard_text_search(bind_tables(spark, data_dir), delivery.SEARCH_PATTERNS)


def _amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/unit_amendments.parquet")


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each unit with its span of time, and read the history back."""
    path = new_work_dir(spark, "unit-history")
    history = versions.unit_history(bind_tables(spark, data_dir).raw("units"), _amendments(spark, data_dir))
    versions.write_history(history, path)
    return versions.read_history(spark, path)


def survival_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons still alive by days since the crash, for each person type."""
    return survival.survival_after_crash(bind_tables(spark, data_dir).raw("persons"), _crashes(spark, data_dir))


def same_vehicle_protection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much riding without belt or helmet raises the odds of death within one vehicle."""
    return survival.same_vehicle_protection(bind_tables(spark, data_dir).raw("persons"))


def crash_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most unusual pile-up of crashes that began in each week."""
    return surveillance.crash_bursts(_crashes(spark, data_dir))


def crash_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady crash level per county."""
    return surveillance.crash_level_changes(_crashes(spark, data_dir))


def vehicle_counts_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store vehicle summaries per county and month, and answer every period from them."""
    path = new_work_dir(spark, "vehicle-sketches")
    vehicles.monthly_vehicle_sketches(bind_tables(spark, data_dir).raw("units"), _crashes(spark, data_dir)).write.parquet(path)
    return vehicles.vehicle_counts_any_period(spark, path)


def driver_crash_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each driver is among drivers who crashed together."""
    return networks.driver_crash_network(spark.read.parquet(f"{data_dir.rstrip('/')}/driver_ids.parquet"))


def crash_map_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store crashes for a map and fetch one window per county."""
    return map_store.crash_map_windows(_crashes(spark, data_dir), new_work_dir(spark, "crash-map"))
