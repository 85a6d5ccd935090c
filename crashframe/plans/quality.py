"""Data-quality reports over the delivered crash tables.

Profiles of many columns are computed in one scan per table: every count is
an aggregate expression of the same global aggregation, and the wide result
row is turned into one row per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions import is_valid_vin, strip_space
from crashframe.operators import flag_any
from crashframe.operators.keyed import row_hashes
from crashframe.schema import COLUMN_TYPES, TABLE_NAMES, UNIT_KEY
from crashframe.sources.tables import CrashTables

K = list(UNIT_KEY)


def repeat_vehicles(t: CrashTables) -> DataFrame:
    """Valid VINs found in two or more crashes, with the count and first crash."""
    return (t.raw("units").where(is_valid_vin("VIN")).groupBy("VIN")
            .agg(F.count_distinct("CRASH_ID").alias("crash_count"),
                 F.min("CRASH_ID").alias("first_crash_id"))
            .where(F.col("crash_count") >= 2))


REPEAT_VEHICLES_SQL = """
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count, min(CRASH_ID) AS first_crash_id
FROM units WHERE regexp_full_match(VIN, '[A-HJ-NPR-Z0-9]{17}')
GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
"""


def _named(column: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col(f"`{column.replace('`', '``')}`")


def unit_version_conflicts(t: CrashTables) -> DataFrame:
    """Units with two or more distinct rows, and which columns differ between them.

    A column differs when its smallest and largest values differ, or when it
    is null in some rows and not in others.  Columns are listed by name.
    """
    units = t.distinct("units")
    others = sorted(c for c in units.columns if c not in K)
    # Only units with several distinct rows need the per-column comparison;
    # finding them is one cheap count per unit on the already deduplicated rows.
    multi = units.groupBy(*K).count().where(F.col("count") >= 2).select(*K)
    units = units.join(multi, K, "left_semi")
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        v = _named(c)
        aggs.append(((F.min(v) != F.max(v)) | (flag_any(v.isNull()) & flag_any(v.isNotNull()))).alias(f"_d_{i}"))
    grouped = units.groupBy(*K).agg(*aggs)
    names = F.array(*[F.when(F.coalesce(F.col(f"_d_{i}"), F.lit(False)), F.lit(c)) for i, c in enumerate(others)])
    return grouped.select(*K, "versions", F.array_compact(names).alias("differing_columns"))


def orphan_child_rows(t: CrashTables) -> DataFrame:
    """Distinct rows of each dependent table, and how many lack their unit or crash."""
    unit_keys = t.raw("units").select(*K).distinct().withColumn("_has", F.lit(True))
    crash_keys = t.raw("units").select("CRASH_ID").distinct().withColumn("_has", F.lit(True))
    parts = []
    for name in ("persons", "charges", "damages", "endorsements", "restrictions"):
        rows = t.distinct(name)
        keys, parents = (["CRASH_ID"], crash_keys) if name == "damages" else (K, unit_keys)
        parts.append(rows.join(parents, keys, "left")
                     .agg(F.count(F.lit(1)).alias("distinct_rows"),
                          F.count_if(F.col("_has").isNull()).alias("orphan_rows"))
                     .select(F.lit(name).alias("table_name"), "distinct_rows", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_CHILD_ROWS_SQL = """
WITH uk AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units),
ck AS (SELECT DISTINCT CRASH_ID FROM units)
SELECT 'persons' AS table_name, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) - count(uk.CRASH_ID) AS BIGINT) AS orphan_rows
FROM (SELECT DISTINCT * FROM persons) x LEFT JOIN uk ON x.CRASH_ID = uk.CRASH_ID AND x.UNIT_NBR = uk.UNIT_NBR
UNION ALL
SELECT 'charges', count(*), count(*) - count(uk.CRASH_ID)
FROM (SELECT DISTINCT * FROM charges) x LEFT JOIN uk ON x.CRASH_ID = uk.CRASH_ID AND x.UNIT_NBR = uk.UNIT_NBR
UNION ALL
SELECT 'damages', count(*), count(*) - count(ck.CRASH_ID)
FROM (SELECT DISTINCT * FROM damages) x LEFT JOIN ck ON x.CRASH_ID = ck.CRASH_ID
UNION ALL
SELECT 'endorsements', count(*), count(*) - count(uk.CRASH_ID)
FROM (SELECT DISTINCT * FROM endorsements) x LEFT JOIN uk ON x.CRASH_ID = uk.CRASH_ID AND x.UNIT_NBR = uk.UNIT_NBR
UNION ALL
SELECT 'restrictions', count(*), count(*) - count(uk.CRASH_ID)
FROM (SELECT DISTINCT * FROM restrictions) x LEFT JOIN uk ON x.CRASH_ID = uk.CRASH_ID AND x.UNIT_NBR = uk.UNIT_NBR
"""

PROFILE_MEASURES = ("null_rows", "na_rows", "unknown_rows", "blank_rows", "irregular_rows")


def _profile_table(df: DataFrame, table: str) -> DataFrame | None:
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        v = _named(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == "NA").alias(f"a{i}"),
            F.count_if(v == "UNKNOWN").alias(f"u{i}"),
            F.count_if(strip_space(v) == "").alias(f"b{i}"),
            F.count_if(v != F.upper(strip_space(v))).alias(f"r{i}"),
        ]
    wide = df.agg(*aggs)
    args = [x for i, c in enumerate(cols) for x in (F.lit(c), *[F.col(f"{m}{i}") for m in "naubr"])]
    stacked = wide.select(F.stack(F.lit(len(cols)), *args).alias("column_name", *PROFILE_MEASURES))
    return stacked.select(F.lit(table).alias("table_name"), "column_name", *PROFILE_MEASURES)


def placeholder_profile(t: CrashTables) -> DataFrame:
    """Per text column of every table: nulls, NA, UNKNOWN, blanks and irregular text.

    Rows are counted as delivered.  A value is irregular when it differs from
    itself upper-cased and stripped of surrounding white space.
    """
    parts = [p for name in TABLE_NAMES if name in t.names
             for p in [_profile_table(t.raw(name), name)] if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The white-space characters of ``strip_space`` as a DuckDB expression.
_DUCK_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def placeholder_profile_sql(columns: dict[str, list[str]]) -> str:
    """DuckDB statement of ``placeholder_profile`` for the given string columns."""
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_rows, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" = 'NA') AS BIGINT) AS na_rows, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" = 'UNKNOWN') AS BIGINT) AS unknown_rows, "
                f"CAST(count(*) FILTER (WHERE trim(\"{c}\", {_DUCK_WS}) = '') AS BIGINT) AS blank_rows, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" <> upper(trim(\"{c}\", {_DUCK_WS})))"
                f" AS BIGINT) AS irregular_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


def load_report(t: CrashTables, names=TABLE_NAMES) -> DataFrame:
    """Rows read and distinct rows kept for each table, told apart by 128 bits of hash, in one aggregation each."""
    parts = []
    for name in names:
        df = t.raw(name)
        groups = df.select(*row_hashes(df)).groupBy("_hash_a", "_hash_b").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
                                F.count(F.lit(1)).alias("rows_kept"))
                     .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {n}) AS rows_read, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {n})) AS rows_kept"
    for n in TABLE_NAMES)

# The profile statement for the known string columns of the six tables.
PLACEHOLDER_PROFILE_SQL = placeholder_profile_sql({
    name: [c for c, ty in COLUMN_TYPES[name].items() if ty == "string"] for name in TABLE_NAMES})

_UNIT_OTHER_COLUMNS = sorted(c for c in COLUMN_TYPES["units"] if c not in UNIT_KEY)

UNIT_VERSION_CONFLICTS_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM units)\n"
    "SELECT CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT) AS versions,\n"
    "  list_filter([" + ",\n    ".join(
        f"CASE WHEN count(DISTINCT \"{c}\") > 1 OR (count(\"{c}\") > 0 AND count(\"{c}\") < count(*))"
        f" THEN '{c}' END" for c in _UNIT_OTHER_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS differing_columns\n"
    "FROM u GROUP BY 1, 2 HAVING count(*) >= 2")
