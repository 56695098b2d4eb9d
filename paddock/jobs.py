"""Job entry points: each takes a session and the folder of raw extracts
(``<name>.parquet`` per table) and returns the job's result as a DataFrame.

Queries over "the gold tables" clean the raw extracts with the silver rules
on the fly: a table loaded once into an empty warehouse and promoted holds
exactly those rows, so the answer is the same without writing anything.  Jobs
whose purpose is the load itself (silver tables, promotion, full load) write
a warehouse under a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import (analytics, business_report, contests, csv_profile, profiling, race_reports,
                           validation, versions)
from paddock.operators.relational import limit_preview
from paddock.plans.entities import ENTITIES, GOLD, GOLD_PROMOTED, RAW_TABLES, SILVER
from paddock.plans.silver import clean
from paddock.plans.warehouse import Warehouse
from paddock.sources.files import read_csv_exact, read_extract, stage_csv, write_snapshot
from paddock.sources.storage import scratch_dir


def raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw extract as given."""
    return read_extract(spark, raw_dir, name)


def gold(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw extract cleaned as its silver (and so gold) table holds it."""
    return clean(name, raw(spark, raw_dir, name))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse in a fresh shared folder with its own catalog namespaces."""
    root = scratch_dir(spark, label)
    suffix = root.rsplit("-", 1)[-1]
    return Warehouse(spark, root, f"silver_{suffix}", f"gold_{suffix}")


# --------------------------------------------------------------- analytics
def driver_most_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.driver_most_races(gold(spark, raw_dir, "drivers"),
                                       gold(spark, raw_dir, "driver_standings"))


def driver_most_wins(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.driver_most_wins(gold(spark, raw_dir, "drivers"),
                                      gold(spark, raw_dir, "driver_standings"))


def driver_most_race_wins(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.driver_most_race_wins(gold(spark, raw_dir, "drivers"),
                                           gold(spark, raw_dir, "results"))


def constructor_most_wins(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.constructor_most_wins(gold(spark, raw_dir, "constructors"),
                                           gold(spark, raw_dir, "constructor_standings"))


def constructor_most_race_wins(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.constructor_most_race_wins(gold(spark, raw_dir, "constructors"),
                                                gold(spark, raw_dir, "results"))


def most_raced_circuit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.most_raced_circuit(gold(spark, raw_dir, "races"),
                                        gold(spark, raw_dir, "circuits"))


def top_circuit_extreme_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_circuit_extreme_time(gold(spark, raw_dir, "races"),
                                              gold(spark, raw_dir, "results"),
                                              gold(spark, raw_dir, "drivers"))


def top_circuit_fastest_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_circuit_fastest_time(gold(spark, raw_dir, "races"),
                                              gold(spark, raw_dir, "results"),
                                              gold(spark, raw_dir, "drivers"))


def driver_race_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.driver_race_counts(gold(spark, raw_dir, "drivers"),
                                        gold(spark, raw_dir, "driver_standings"))


def circuit_race_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.circuit_race_counts(gold(spark, raw_dir, "races"),
                                         gold(spark, raw_dir, "circuits"))


def constructor_race_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.constructor_race_counts(gold(spark, raw_dir, "constructors"),
                                             gold(spark, raw_dir, "results"))


def pit_stop_summary_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.pit_stop_summary_per_race(raw(spark, raw_dir, "pit_stops"))


def season_champions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.season_champions(gold(spark, raw_dir, "driver_standings"),
                                      gold(spark, raw_dir, "races"),
                                      gold(spark, raw_dir, "drivers"))


def places_gained(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.places_gained(gold(spark, raw_dir, "results"),
                                   gold(spark, raw_dir, "drivers"))


def driver_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.driver_career_summary(gold(spark, raw_dir, "results"),
                                           gold(spark, raw_dir, "drivers"))


def top_drivers_by_race_wins(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_drivers_by_race_wins(gold(spark, raw_dir, "drivers"),
                                              gold(spark, raw_dir, "results"))


def race_winners(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.race_winners(gold(spark, raw_dir, "results"), gold(spark, raw_dir, "races"),
                                  gold(spark, raw_dir, "drivers"))


def fastest_lap_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.fastest_lap_per_race(raw(spark, raw_dir, "lap_times"))


def fastest_pit_stop_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.fastest_pit_stop_per_race(raw(spark, raw_dir, "pit_stops"))


def fastest_lap_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.fastest_lap_by_season(raw(spark, raw_dir, "lap_times"),
                                           raw(spark, raw_dir, "races"))


def best_lap_by_driver_at_circuit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.best_lap_by_driver_at_circuit(raw(spark, raw_dir, "lap_times"),
                                                   raw(spark, raw_dir, "races"))


def lap_time_quantiles_per_circuit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.lap_time_quantiles_per_circuit(raw(spark, raw_dir, "lap_times"),
                                                    raw(spark, raw_dir, "races"))


def pole_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.pole_positions(raw(spark, raw_dir, "qualifying"))


# ------------------------------------------------------------ race reports
def race_lap_chart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return race_reports.race_lap_chart(raw(spark, raw_dir, "lap_times"))


def stint_pace(spark: SparkSession, raw_dir: str) -> DataFrame:
    return race_reports.stint_pace(raw(spark, raw_dir, "lap_times"),
                                   raw(spark, raw_dir, "pit_stops"))


def overtakes_per_driver(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contests.overtakes_per_driver(raw(spark, raw_dir, "lap_times"),
                                         raw(spark, raw_dir, "pit_stops"))


def title_deciders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contests.title_deciders(raw(spark, raw_dir, "results"),
                                   raw(spark, raw_dir, "sprint_results"), raw(spark, raw_dir, "races"))


def driver_and_car_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contests.driver_and_car_effects(raw(spark, raw_dir, "results"),
                                           raw(spark, raw_dir, "races"), raw(spark, raw_dir, "drivers"))


def teammate_head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    return race_reports.teammate_head_to_head(
        *[raw(spark, raw_dir, t) for t in ("results", "qualifying", "drivers")])


def standings_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return race_reports.standings_reconciliation(
        *[raw(spark, raw_dir, t) for t in ("driver_standings", "constructor_standings", "results",
                                           "sprint_results", "races")])


def constructor_season_champions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return race_reports.constructor_season_champions(
        *[gold(spark, raw_dir, t) for t in ("constructor_standings", "races", "constructors")])


def race_results_mart(spark: SparkSession, csv_dir: str, out: str) -> DataFrame:
    """Builds the results mart from the headered CSV extracts in ``csv_dir`` and
    replaces the Parquet snapshot at ``out`` with it."""
    results = read_csv_exact(spark, f"{csv_dir}/results.csv", multiline=False)
    named = [read_csv_exact(spark, f"{csv_dir}/{t}.csv")
             for t in ("races", "circuits", "drivers", "constructors", "status")]
    write_snapshot(race_reports.race_results_mart(clean("results", results), *named), out)
    return spark.read.parquet(out)


def driver_version_history(spark: SparkSession, extracts: list[DataFrame], root: str) -> DataFrame:
    """Applies full driver extracts in turn, writes the current drivers, one row
    each, to ``<root>/current`` and returns every version with the loads it held for."""
    drivers = [clean("drivers", extract) for extract in extracts]
    for load_id, extract in enumerate(drivers, start=1):
        versions.record_versions(extract, f"{root}/versions", "driverId", load_id)
    log = versions.read_log(spark, f"{root}/versions", drivers[0].schema)
    history = versions.version_history(log, "driverId")
    write_snapshot(history.where("is_current").select(*drivers[0].columns), f"{root}/current")
    return history.select("driverId", "version", "code", "surname", "nationality",
                          "valid_from_load", "valid_to_load", "is_current")


# ---------------------------------------------------- validation and profiles
def raw_tables(spark: SparkSession, raw_dir: str,
               names: list[str] | None = None) -> dict[str, DataFrame]:
    """The raw extracts by table name (the file name before ``.parquet``)."""
    return {n: raw(spark, raw_dir, n) for n in (names or RAW_TABLES)}


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.orphan_references(raw_tables(spark, raw_dir))


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.duplicate_keys(raw_tables(spark, raw_dir))


def conversion_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.conversion_failures(raw_tables(spark, raw_dir))


def marker_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.marker_census(raw_tables(spark, raw_dir))


def profile_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_overview(raw_tables(spark, raw_dir))


def profile_column_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_column_stats(raw_tables(spark, raw_dir))


def profile_column_stats_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_column_stats_approx(raw_tables(spark, raw_dir))


def profile_top_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_top_values(raw_tables(spark, raw_dir))


def profile_top_values_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_top_values_approx(raw_tables(spark, raw_dir))


def profile_histograms(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_histograms(raw_tables(spark, raw_dir))


def profile_correlations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_correlations(raw_tables(spark, raw_dir))


def profile_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.profile_duplicates(raw_tables(spark, raw_dir))


def schema_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = scratch_dir(spark, "schema-export")
    return profiling.export_schemas(spark, raw_tables(spark, raw_dir), out)


# ------------------------------------------------------------------- loads
def load_silver_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Loads one raw extract into the silver layer of a new warehouse and
    returns the silver table.  Pit stops first load races, whose silver
    table gives each stop its date."""
    wh = new_warehouse(spark, f"silver-{name}")
    if name == "pit_stops":
        wh.load_silver("races", raw(spark, raw_dir, "races"))
    wh.load_silver(name, raw(spark, raw_dir, name))
    return wh.read(SILVER, name)


def load_extract(spark: SparkSession, name: str, extract: DataFrame) -> DataFrame:
    """Loads an extract DataFrame (raw columns) of ``name`` into the silver
    layer of a new warehouse and returns the silver table."""
    wh = new_warehouse(spark, f"silver-{name}")
    wh.load_silver(name, extract)
    return wh.read(SILVER, name)


def silver_circuits(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "circuits")


def silver_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "races")


def silver_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "constructors")


def silver_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "drivers")


def silver_constructor_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "constructor_results")


def silver_driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "driver_standings")


def silver_constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "constructor_standings")


def silver_pit_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "pit_stops")


def silver_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "lap_times")


def silver_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "results")


def silver_sprint_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "sprint_results")


def silver_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_silver_table(spark, raw_dir, "qualifying")


def gold_promotion(spark: SparkSession, raw_dir: str, name: str = "results") -> DataFrame:
    """Loads one extract into silver, promotes it to gold and returns the
    gold table."""
    wh = new_warehouse(spark, f"gold-{name}")
    if name == "pit_stops":
        wh.load_silver("races", raw(spark, raw_dir, "races"))
    wh.load_silver(name, raw(spark, raw_dir, name))
    wh.promote(name)
    return wh.read(GOLD, name)


def warehouse_full_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads all twelve extracts into silver and promotes the gold tables;
    returns ``(table_name, row_count)`` per written table."""
    return new_warehouse(spark, "full-load").full_load(raw_dir)


def schema_conformance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the warehouse and checks every silver table against its
    declared schema; fails on any difference."""
    wh = new_warehouse(spark, "conformance")
    wh.full_load(raw_dir)
    return validation.schema_conformance(
        spark, {name: wh.read(SILVER, name) for name in RAW_TABLES})


def preview_results(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned results rows by resultId, then every other
    column in declared order (NULLs first)."""
    results = gold(spark, raw_dir, "results")
    return limit_preview(results, results.columns, n)


# ------------------------------------------------------------- CSV extracts
def csv_folder_profile(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Types, missing and distinct cells and ranges of every CSV file in a folder.  The
    schema of each file is written below the shared scratch folder."""
    scratch = scratch_dir(spark, "csv-profile")
    return csv_profile.profile_csv_folder(spark, csv_dir, f"{scratch}/cells", f"{scratch}/schemas")


def csv_business_report(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The five business questions, answered from headered CSV extracts."""
    staged = scratch_dir(spark, "report-extracts")
    return business_report.business_report({
        name: clean(name, stage_csv(spark, f"{csv_dir}/{name}.csv", f"{staged}/{name}"))
        for name in business_report.TABLES})


def csv_warehouse_load(spark: SparkSession, csv_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads the CSV extracts of all entities into silver, promotes the dimensions and
    the facts of the business questions, and returns every stored column with its type,
    rows and NULLs.  Without ``wh`` the warehouse is a new one."""
    wh = wh or new_warehouse(spark, "csv-load")
    promoted = [*GOLD_PROMOTED, "seasons", "status"]
    wh.full_load(csv_dir, "csv", tables=list(ENTITIES), promoted=promoted)
    stored = {wh.label(layer, name): wh.read(layer, name)
              for layer, names in ((SILVER, ENTITIES), (GOLD, promoted)) for name in names}
    return profiling.profile_overview(stored).select(
        "table_name", "position", "column_name", "data_type", "row_count", F.col("missing").alias("null_count"))
