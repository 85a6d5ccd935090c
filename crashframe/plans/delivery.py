"""Preparing crash data for others: clean tables, nested documents, a public release, a text search."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.predicates import strip_space
from crashframe.operators.keyed import flag_any, mark_known
from crashframe.schema import COLUMN_TYPES, PERSON_KEY, TABLE_NAMES, UNIT_KEY
from crashframe.sources.tables import CrashTables

#: Keys sent to all executors at most, some 20 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Texts that stand for a missing value, in every column and in single ones.
PLACEHOLDERS = ("", "NA", "UNKNOWN")
CODE_PLACEHOLDERS = {"VEH_LIC_STATE_ID": ("98", "99"), "VEH_COLOR_ID": ("98", "99")}


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def tidy(df: DataFrame) -> DataFrame:
    """Distinct rows with text stripped and upper-cased, and placeholders as null."""
    texts = set(_text_columns(df))
    columns = []
    for name in df.columns:
        column = _quoted(name)
        if name in texts:
            text = F.upper(strip_space(column))
            missing = [*PLACEHOLDERS, *CODE_PLACEHOLDERS.get(name, ())]
            column = F.when(~text.isin(missing), text).alias(name)
        columns.append(column)
    return df.select(*columns).distinct()


def _mark_known(rows: DataFrame, keys: list[str], units: DataFrame, path: str) -> DataFrame:
    """Every row with ``_known``: whether ``units`` has its keys.

    The few keys without units are stored in ``path`` and sent to all tasks, so
    that the rows themselves stay where they are; only if there are very many do
    the rows have to be shuffled.
    """
    rows.select(*keys).distinct().join(units.select(*keys).distinct(), keys, "left_anti").write.mode("overwrite").parquet(path)
    unmatched = rows.sparkSession.read.parquet(path).select(*[F.col(c).alias(f"_{c}") for c in keys], F.lit(False).alias("_known"))
    if unmatched.count() > MAX_BROADCAST_KEYS:
        return mark_known(rows, keys, units, "_known")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return rows.join(F.broadcast(unmatched), same, "left").select(*map(_quoted, rows.columns), F.coalesce("_known", F.lit(True)).alias("_known"))


def clean_crash_tables(t: CrashTables, out_dir: str) -> DataFrame:
    """Write the clean tables, and apart from them the rows whose unit or crash is unknown.

    Clean rows go to ``<out_dir>/clean/<table>`` with the columns they came
    with, the others to ``<out_dir>/set_aside/<table>`` with a ``reason``.
    Returns one row per table: clean rows, rows set aside, and filled text
    values in the clean rows.
    """
    reports = []
    for name in TABLE_NAMES:  # units first: the other tables refer to them
        clean, aside, tidied = (f"{out_dir.rstrip('/')}/{part}/{name}" for part in ("clean", "set_aside", "tidied"))
        if name == "units":
            tidy(t.raw(name)).write.mode("overwrite").parquet(clean)
            units = t.raw(name).sparkSession.read.parquet(clean)
            set_aside = F.lit(0).cast("bigint")
        else:
            tidy(t.raw(name)).write.mode("overwrite").parquet(tidied)
            keys = ["CRASH_ID"] if name == "damages" else list(UNIT_KEY)
            rows = _mark_known(units.sparkSession.read.parquet(tidied), keys, units, f"{out_dir.rstrip('/')}/unmatched/{name}")
            rows.where("_known").drop("_known").write.mode("overwrite").parquet(clean)
            reason = F.lit(f"{', '.join(keys)} not in units")
            rows.where("NOT _known").drop("_known").withColumn("reason", reason).write.mode("overwrite").parquet(aside)
            set_aside = F.lit(units.sparkSession.read.parquet(aside).count())
        kept = units.sparkSession.read.parquet(clean)
        values = sum((F.count(_quoted(c)) for c in _text_columns(kept)), F.lit(0).cast("bigint"))
        reports.append(kept.agg(F.count(F.lit(1)).alias("clean_rows"), values.alias("clean_values"))
                       .select(F.lit(name).alias("table_name"), "clean_rows", set_aside.alias("set_aside_rows"), "clean_values"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def clean_crash_tables_sql(columns: dict[str, dict[str, str]]) -> str:
    """DuckDB statement of ``clean_crash_tables`` for tables with the given column types."""
    tidied, parts = [], []
    for table, types in columns.items():
        texts = [c for c, kind in types.items() if kind == "string"]
        cells = [f"CASE WHEN {text} NOT IN ({', '.join(repr(p) for p in missing)}) THEN {text} END AS {c}"
                 if c in texts else c for c in types
                 for text in [f"upper(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"]
                 for missing in [[*PLACEHOLDERS, *CODE_PLACEHOLDERS.get(c, ())]]]
        tidied.append(f"t_{table} AS (SELECT DISTINCT {', '.join(cells)} FROM {table})")
        keys = "CRASH_ID" if table == "damages" else "CRASH_ID, UNIT_NBR"
        known = f"({keys}) IN (SELECT ({keys}) FROM t_units)"
        parts.append(f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {known}) AS clean_rows, "
                     f"count(*) FILTER (WHERE NOT {known}) AS set_aside_rows, "
                     + " + ".join(f"count({c}) FILTER (WHERE {known})" for c in texts) + f" AS clean_values FROM t_{table}")
    return "WITH " + ",\n".join(tidied) + "\n" + "\nUNION ALL\n".join(parts)


CLEAN_CRASH_TABLES_SQL = clean_crash_tables_sql(COLUMN_TYPES)

# The lists of a crash document: the fields of an element, from the table of that name.
DOCUMENT_LISTS = {
    "units": ("UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "DEATH_CNT"),
    "persons": ("UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID"),
    "charges": ("UNIT_NBR", "PRSN_NBR", "CHARGE"),
}


def crash_documents(crashes: DataFrame, t: CrashTables) -> DataFrame:
    """One nested record per crash: when, where, and its units, persons, charges and damages.

    All tables are brought to one shape and grouped by crash together, in one
    shuffle.  Lists hold each distinct element once, sorted, null first.
    """
    about = ["CRASH_TIME", "CNTY_ID", "CRASH_SEV_ID"]
    parts = [crashes.select("CRASH_ID", F.struct(*about).alias("_crash")),
             t.raw("damages").select("CRASH_ID", F.col("DAMAGED_PROPERTY").alias("damages"))]
    parts += [t.raw(name).select("CRASH_ID", F.struct(*fields).alias(name)) for name, fields in DOCUMENT_LISTS.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    lists = [F.array_sort(F.collect_set(name)).alias(name) if name == "damages" else F.sort_array(F.collect_set(name)).alias(name)
             for name in (*DOCUMENT_LISTS, "damages")]
    return (rows.groupBy("CRASH_ID").agg(F.max("_crash").alias("_crash"), *lists)
            .select("CRASH_ID", *[F.col(f"_crash.{c}").alias(c) for c in about], *DOCUMENT_LISTS, "damages"))


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON record a line, nulls included, and return the records as read back."""
    moments = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    documents.write.mode("overwrite").options(ignoreNullFields="false", **moments).json(path)
    return documents.sparkSession.read.schema(documents.schema).options(**moments).json(path)


CRASH_DOCUMENTS_SQL = """
WITH ids AS (SELECT CRASH_ID FROM crashes UNION SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM persons
             UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages),
u AS (SELECT CRASH_ID, list({'UNIT_NBR': UNIT_NBR, 'VEH_MAKE_ID': VEH_MAKE_ID, 'VEH_BODY_STYL_ID': VEH_BODY_STYL_ID,
        'DEATH_CNT': DEATH_CNT} ORDER BY UNIT_NBR NULLS FIRST, VEH_MAKE_ID NULLS FIRST, VEH_BODY_STYL_ID NULLS FIRST,
        DEATH_CNT NULLS FIRST) AS units
      FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, DEATH_CNT FROM units) GROUP BY 1),
p AS (SELECT CRASH_ID, list({'UNIT_NBR': UNIT_NBR, 'PRSN_NBR': PRSN_NBR, 'PRSN_TYPE_ID': PRSN_TYPE_ID,
        'PRSN_INJRY_SEV_ID': PRSN_INJRY_SEV_ID} ORDER BY UNIT_NBR NULLS FIRST, PRSN_NBR NULLS FIRST,
        PRSN_TYPE_ID NULLS FIRST, PRSN_INJRY_SEV_ID NULLS FIRST) AS persons
      FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_INJRY_SEV_ID FROM persons) GROUP BY 1),
c AS (SELECT CRASH_ID, list({'UNIT_NBR': UNIT_NBR, 'PRSN_NBR': PRSN_NBR, 'CHARGE': CHARGE}
        ORDER BY UNIT_NBR NULLS FIRST, PRSN_NBR NULLS FIRST, CHARGE NULLS FIRST) AS charges
      FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM charges) GROUP BY 1),
d AS (SELECT CRASH_ID, list(DAMAGED_PROPERTY ORDER BY DAMAGED_PROPERTY) AS damages
      FROM (SELECT DISTINCT CRASH_ID, DAMAGED_PROPERTY FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL) GROUP BY 1)
SELECT CRASH_ID, CRASH_TIME, CNTY_ID, CRASH_SEV_ID, coalesce(units, []) AS units, coalesce(persons, []) AS persons,
       coalesce(charges, []) AS charges, coalesce(damages, []) AS damages
FROM ids LEFT JOIN crashes USING (CRASH_ID) LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""

RELEASED = ["age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3"]


def public_person_groups(persons: DataFrame, smallest: int = 10) -> DataFrame:
    """Groups of persons alike in coarse details, none of fewer than ``smallest`` persons.

    Persons in small groups first lose their ZIP area; those whose group is
    still small then are withheld.
    """
    age = F.floor(F.col("PRSN_AGE") / 10).cast("int") * 10
    details = [age, F.col("PRSN_GNDR_ID"), F.col("PRSN_ETHNICITY_ID"), F.substring("DRVR_ZIP", 1, 3)]
    each = (persons.groupBy(*PERSON_KEY)
            .agg(*[F.min(value).alias(name) for name, value in zip(RELEASED, details)],
                 flag_any(F.col("DEATH_CNT") == 1).alias("_killed")))
    groups = each.groupBy(*RELEASED).agg(F.count(F.lit(1)).alias("persons"), F.count_if("_killed").alias("killed"))
    return (groups.withColumn("zip3", F.when(F.col("persons") >= smallest, F.col("zip3"))).groupBy(*RELEASED)
            .agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))
            .where(F.col("persons") >= smallest))


def public_person_records(groups: DataFrame, piece: int = 10_000) -> DataFrame:
    """One record per person of the published groups: the four details and ``killed``.

    Records are made from the counts, so nothing else about a person can reach
    them.  Large groups are written in pieces by many tasks.
    """
    counts = F.array(F.struct(F.lit(True).alias("killed"), F.col("killed").alias("n")),
                     F.struct(F.lit(False).alias("killed"), (F.col("persons") - F.col("killed")).alias("n")))
    pieces = (groups.select(*RELEASED, F.explode(counts).alias("_c")).where(F.col("_c.n") > 0)
              .select(*RELEASED, "_c.*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_c.n") - 1, F.lit(piece).cast("bigint"))).alias("_from")))
    return (pieces.repartition(*RELEASED, "killed", "_from")
            .select(*RELEASED, "killed", F.explode(F.sequence("_from", F.least(F.col("_from") + piece, "n") - 1)).alias("_i"))
            .drop("_i"))


PUBLIC_PERSON_GROUPS_SQL = """
WITH p AS (SELECT CAST(floor(min(PRSN_AGE) / 10) * 10 AS INTEGER) AS age_band, min(PRSN_GNDR_ID) AS PRSN_GNDR_ID,
                  min(PRSN_ETHNICITY_ID) AS PRSN_ETHNICITY_ID, min(substr(DRVR_ZIP, 1, 3)) AS zip3,
                  coalesce(bool_or(DEATH_CNT = 1), false) AS k
           FROM persons GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR),
q AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 10
                        THEN zip3 END AS zip3) FROM p)
SELECT age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3, count(*) AS persons, count(*) FILTER (WHERE k) AS killed
FROM q GROUP BY ALL HAVING count(*) >= 10
"""


# What the standard text search looks for.
SEARCH_PATTERNS = ("%CAR%", "%INSURANCE%", "SPEEDING - __ MPH IN A __ MPH ZONE")


def wildcard_text_search(t: CrashTables, patterns: Iterable[str]) -> DataFrame:
    """Where texts that match a pattern as a whole occur: column, text, distinct rows and crashes.

    ``%`` stands for any run of characters and ``_`` for one; all others,
    backslashes too, stand for themselves.
    """
    parts = []
    for name in t.names:
        texts = _text_columns(t.raw(name))
        tests = [(p, c, F.coalesce(_quoted(c).like(p.replace("\\", "\\\\")), F.lit(False))) for p in patterns for c in texts]
        if not tests:
            continue
        hits = F.array_compact(F.array(*[
            F.when(test, F.struct(F.lit(p).alias("pattern"), F.lit(c).alias("column_name"), _quoted(c).alias("value")))
            for p, c, test in tests]))
        found = tests[0][2]
        for _, _, test in tests[1:]:
            found = found | test
        parts.append(t.distinct(name).where(found).select("CRASH_ID", F.explode(hits).alias("_hit"))
                     .groupBy("_hit.pattern", F.lit(name).alias("table_name"), "_hit.column_name", "_hit.value")
                     .agg(F.count(F.lit(1)).alias("matching_rows"), F.count_distinct("CRASH_ID").alias("crashes")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def wildcard_text_search_sql(columns: dict[str, dict[str, str]], patterns: Iterable[str]) -> str:
    """DuckDB statement of ``wildcard_text_search`` for tables with the given column types."""
    return "\nUNION ALL\n".join(
        f"SELECT '{p}' AS pattern, '{table}' AS table_name, '{c}' AS column_name, {c} AS value, "
        f"count(*) AS matching_rows, count(DISTINCT CRASH_ID) AS crashes "
        f"FROM (SELECT DISTINCT * FROM {table}) WHERE {c} LIKE '{p}' GROUP BY {c}"
        for p in patterns for table, types in columns.items() for c, kind in types.items() if kind == "string")


WILDCARD_TEXT_SEARCH_SQL = wildcard_text_search_sql(COLUMN_TYPES, SEARCH_PATTERNS)
