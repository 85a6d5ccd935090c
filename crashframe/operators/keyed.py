"""Per-key selection and existence tests, all expressed as aggregates.

Each operator is one hash- or sort-aggregate on the key with a map-side
partial step, so a key that holds a large share of the rows is combined
inside each task before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.session import ensure_checkpoint_dir


def smallest_per_key(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the smallest ``value_cols`` tuple, null first.

    Replaces "keep an arbitrary row per key" with a deterministic choice; the
    values of the kept tuple all come from the same input row.
    """
    best = F.min(F.struct(*[F.col(c) for c in value_cols])).alias("_min")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_min.{c}").alias(c) for c in value_cols]))


#: Names of the columns that ``row_hashes`` makes.
ROW_HASHES = ("_hash_a", "_hash_b")


def _column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def distinct_rows(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row of ``df`` once, dealt out by a hash of all columns or of those in ``by``.

    Rows are dealt out before they are compared.  ``distinct`` alone would first
    compare them where they are read, and keep nearly all rows of a file in one
    task's memory, as few are repeated.  Copies of a row follow each other in the
    shuffle, where compression leaves little of them.
    """
    return df.repartition(*[_column(c) for c in by or df.columns]).distinct()


def row_hashes(df: DataFrame) -> list[Column]:
    """128 bits, in two numbers, that tell the distinct rows of ``df`` apart.

    Hashing skips nulls, so which columns are null is hashed as well.
    """
    every = [_column(c) for c in df.columns]
    every += [c.isNull() for c in every]
    return [F.xxhash64(*every).alias(ROW_HASHES[0]), F.xxhash64(F.lit(1), *every).alias(ROW_HASHES[1])]


#: Rows that may be repeated are told by one of so many marks, which bounds what each task has to know.
MARKS = 2**20


def distinct_of_few_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row of ``df`` once, sending whole rows only where some may be repeated.

    Hashes are counted first.  A row whose hash has no mark in common with a
    repeated one occurs once and stays where it is read; the others are compared
    in full.  Suits wide rows; a narrow one is hardly larger than its hash.
    """
    ensure_checkpoint_dir(df.sparkSession)
    row_hash = row_hashes(df)[0]
    mark = F.pmod(F.col(ROW_HASHES[0]), F.lit(MARKS)).alias("_mark")
    marks = F.broadcast(df.select(row_hash).groupBy(ROW_HASHES[0]).count().where(F.col("count") > 1)
                        .select(mark).distinct().checkpoint())
    rows = df.withColumn("_mark", F.pmod(row_hash, F.lit(MARKS)))
    once, maybe_repeated = (rows.join(marks, "_mark", how).drop("_mark") for how in ("left_anti", "left_semi"))
    return once.union(maybe_repeated.distinct())


def flag_any(pred: Column) -> Column:
    """Aggregate: does any row of the group satisfy ``pred``?  Null counts as no."""
    return F.bool_or(F.coalesce(pred, F.lit(False)))


def keys_without_match(df: DataFrame, keys: Sequence[str], pred: Column) -> DataFrame:
    """Keys that have rows, none of which satisfies ``pred`` (null is no match)."""
    return (df.groupBy(*keys).agg(flag_any(pred).alias("_hit"))
            .where(~F.col("_hit")).select(*keys))


def with_group_value(df: DataFrame, keys: Sequence[str], value: Column, name: str,
                     spread_by: Sequence[str], largest: bool = False, pieces: int = 256) -> DataFrame:
    """Every row with the smallest (or largest) ``value`` of its group as column ``name``.

    A group is split into up to ``pieces`` parts by a hash of ``spread_by``;
    parts are reduced first, then groups, and each result goes back to just
    the parts its group has.  A key that holds a large share of the rows thus
    never meets in one task.  Rows with a null key are dropped.
    """
    extreme = F.max if largest else F.min
    part = F.pmod(F.xxhash64(*spread_by), F.lit(pieces)).cast("int")
    rows = df.withColumn("_part", part).withColumn("_value", value)
    parts = rows.groupBy(*keys, "_part").agg(extreme("_value").alias("_value"))
    groups = (parts.groupBy(*keys)
              .agg(extreme("_value").alias(name), F.collect_list("_part").alias("_parts"))
              .select(*keys, name, F.explode("_parts").alias("_part")))
    return rows.drop("_value").join(groups, [*keys, "_part"]).drop("_part")


def mark_known(df: DataFrame, keys: Sequence[str], known: DataFrame, name: str, pieces: int = 256) -> DataFrame:
    """Every row of ``df``, with ``name`` telling whether its keys occur in ``known``.

    The keys are looked up once for each of up to ``pieces`` parts of a group, and
    the answers go back to these parts, so that a key with a large share of the
    rows is spread over many tasks.  A null key is never known.
    """
    part = F.pmod(F.xxhash64(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]), F.lit(pieces)).cast("int")
    rows = df.withColumn("_part", part)
    found = (rows.select(*keys, "_part").distinct().join(known.select(*keys).distinct(), list(keys), "left_semi")
             .withColumn(name, F.lit(True)))
    return (rows.join(found, [*keys, "_part"], "left").select(*[rows[f"`{c.replace('`', '``')}`"] for c in df.columns],
                                                            F.coalesce(name, F.lit(False)).alias(name)))
