"""Watching crash counts: sudden bursts on the map, and lasting changes of a county's level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.predicates import utc_date

COUNTY = ["STATE_ID", "CNTY_ID"]
SQUARE_M = 20_000
#: Largest block of squares and longest span of weeks that a burst can fill.
MAX_SIZE, MAX_WEEKS = 3, 4
#: Shuffles of the crash times; the standard error of a chance is at most 0.016.
SHUFFLES = 999
FOUND = "shuffle int, week int, block int, weeks int, crashes long, expected double, score double"


class Windows:
    """All blocks of squares with crashes, over all spans of weeks, and their scores."""

    def __init__(self, squares: np.ndarray):
        """``squares`` has the two numbers of every square with crashes."""
        blocks: dict[tuple[int, int, int], list[int]] = {}
        for square, (x, y) in enumerate(squares.tolist()):
            for size in range(1, MAX_SIZE + 1):
                for left in range(size):
                    for below in range(size):
                        blocks.setdefault((x - left, y - below, size), []).append(square)
        self.blocks = np.array(list(blocks))
        self._members = np.concatenate(list(blocks.values()))
        self._starts = np.cumsum([0, *map(len, blocks.values())])[:-1]

    def best(self, counts: np.ndarray, per_week: bool) -> list[tuple[int, int, int, int, float, float]]:
        """The highest score of every week, or only the highest of all, given the crashes per square and week.

        Rows are week, block, number of weeks, crashes, expected crashes and score.
        """
        total, weeks = int(counts.sum()), counts.shape[1]
        in_block = np.add.reduceat(counts[self._members], self._starts, axis=0)
        share = in_block.sum(axis=1) / total
        by_week = counts.sum(axis=0)
        best: dict[int, tuple] = {}
        for span in range(1, min(MAX_WEEKS, weeks) + 1):
            begins = weeks - span + 1
            held = sum(in_block[:, i:begins + i] for i in range(span))
            expected = np.outer(share, sum(by_week[i:begins + i] for i in range(span)))
            for week in range(begins) if per_week else (0,):
                width = 1 if per_week else begins
                c, e = held[:, week:week + width].ravel(), expected[:, week:week + width].ravel()
                place, score = _highest_score(c, e, total)
                if score > best.get(week, (0.0,))[-1]:
                    best[week] = (week + place % width, place // width, span, int(c[place]), float(e[place]), score)
        return list(best.values())


def _highest_score(held: np.ndarray, expected: np.ndarray, total: int) -> tuple[int, float]:
    """Place and value of the highest score; zero if no window holds more than expected.

    A bound that needs no logarithm leaves few windows to score.
    """
    def score(c, e):
        rest = total - c
        return c * np.log(c / e) + rest * np.log(np.maximum(rest, 1) / (total - e))

    bound = np.zeros(len(held))
    np.divide((held - expected) ** 2 * total, expected * (total - expected), out=bound, where=held > expected * (1 + 1e-12))
    first = int(bound.argmax())
    if not bound[first]:
        return first, 0.0
    places = np.flatnonzero(bound >= score(held[first], expected[first]) * (1 - 1e-9))
    scores = score(held[places], expected[places])
    return int(places[scores.argmax()]), float(scores.max())


def crash_bursts(crashes: DataFrame, shuffles: int = SHUFFLES) -> DataFrame:
    """For every week, the place where the most unusual pile-up of crashes began, and how likely chance explains it.

    A scan statistic: the score compares a window's crashes with what its place
    and its weeks usually have.  For the chance, the times are shuffled among
    the crashes again and again, and the highest score anywhere is noted.
    Crashes are first counted per square and week; that table grows with the map
    and the years but not with the crashes, and shuffled tables are drawn from
    its sums.  The shuffles run as parallel tasks.  Works for up to a billion crashes.
    """
    spark = crashes.sparkSession
    day = utc_date(crashes.schema["CRASH_TIME"].dataType.simpleString(), "CRASH_TIME")
    placed = crashes.where(F.col("CRASH_TIME").isNotNull() & F.col("X_M").isNotNull() & F.col("Y_M").isNotNull()
                           & ~((F.col("X_M") == 0) & (F.col("Y_M") == 0)))
    cells = placed.groupBy(F.floor(F.col("X_M") / SQUARE_M).cast("int").alias("x"), F.floor(F.col("Y_M") / SQUARE_M).cast("int").alias("y"),
                           F.trunc(day, "week").alias("week")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    schema = "week date, square_x int, square_y int, size int, weeks int, crashes bigint, expected double, score double, p_value double"
    if cells.empty:
        return spark.createDataFrame([], schema)
    first = pd.Timestamp(cells["week"].min())
    week = ((pd.to_datetime(cells["week"]) - first).dt.days // 7).to_numpy()
    squares, square = np.unique(cells[["x", "y"]].to_numpy(), axis=0, return_inverse=True)
    counts = np.zeros((len(squares), week.max() + 1), np.int64)
    counts[square.ravel(), week] = cells["n"]
    shared = spark.sparkContext.broadcast((squares, counts))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares, counts = shared.value
        windows, rows = Windows(squares), []
        for number in (int(i) for frame in frames for i in frame["id"]):
            table = counts if number == 0 else _shuffled(counts, np.random.default_rng(number))
            rows += [(number, *found) for found in windows.best(table, per_week=number == 0)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    tasks = min(shuffles + 1, 4 * spark.sparkContext.defaultParallelism)
    found = spark.range(0, shuffles + 1, 1, tasks).mapInPandas(scan, FOUND).toPandas()
    by_chance = np.sort(found.loc[found["shuffle"] > 0, "score"].to_numpy())
    blocks = Windows(squares).blocks
    rows = []
    for r in found[found["shuffle"] == 0].itertuples():
        as_high = len(by_chance) - int(np.searchsorted(by_chance, r.score * (1 - 1e-12)))
        x, y, size = blocks[r.block].tolist()
        rows.append(((first + pd.Timedelta(weeks=r.week)).date(), x, y, size, r.weeks, r.crashes, r.expected, r.score, (as_high + 1) / (shuffles + 1)))
    return spark.createDataFrame(rows, schema)


def _shuffled(counts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Crashes per square and week after the weeks were dealt anew to all crashes."""
    left, out = counts.sum(axis=0), np.empty_like(counts)
    for square, crashes in enumerate(counts.sum(axis=1)):
        out[square] = random.multivariate_hypergeometric(left, crashes, method="marginals")
        left = left - out[square]
    return out


def steady_periods(crashes: np.ndarray, days: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """The cheapest way to cut a series of months into periods, as (first month, month after the last).

    A period costs ``cost`` plus its deviance from a steady rate per day.
    The best way to cut the months up to any point extends a best way to cut
    those before its last period.
    """
    months = len(crashes)
    so_far, length = np.concatenate(([0], np.cumsum(crashes))), np.concatenate(([0], np.cumsum(days)))
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(crashes > 0, crashes * np.log(crashes / days), 0.0)
        fixed = np.concatenate(([0], np.cumsum(terms)))
        least, begin = np.zeros(months + 1), np.zeros(months + 1, int)
        for end in range(1, months + 1):
            total, span = so_far[end] - so_far[:end], length[end] - length[:end]
            deviance = fixed[end] - fixed[:end] - np.where(total > 0, total * np.log(total / span), 0.0)
            costs = least[:end] + cost + 2 * deviance
            begin[end] = costs.argmin()
            least[end] = costs[begin[end]]
    periods, end = [], months
    while end:
        periods.append((int(begin[end]), end))
        end = int(begin[end])
    return periods[::-1]


def crash_level_changes(crashes: DataFrame, cost: float = 6.0) -> DataFrame:
    """Each county's history, cut into periods in which crashes kept a steady level.

    Crashes are counted per county and month before a county's months meet in
    one task.  Quiet months count as zero.
    """
    day = utc_date(crashes.schema["CRASH_TIME"].dataType.simpleString(), "CRASH_TIME")
    counts = (crashes.where(F.col("CRASH_TIME").isNotNull()).groupBy(*COUNTY, F.trunc(day, "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("crashes")))
    first, last = counts.agg(F.min("month"), F.max("month")).first()

    def cut(county: pd.DataFrame) -> pd.DataFrame:
        months = pd.period_range(first, last, freq="M")
        series = pd.Series(county["crashes"].to_numpy(), pd.PeriodIndex(pd.to_datetime(county["month"]), freq="M"))
        series = series.reindex(months, fill_value=0).to_numpy()
        days = months.days_in_month.to_numpy()
        rows = [(months[a].start_time.date(), months[b - 1].start_time.date(), int(series[a:b].sum()), series[a:b].sum() / days[a:b].sum())
                for a, b in steady_periods(series, days, cost)]
        out = pd.DataFrame(rows, columns=["first_month", "last_month", "crashes", "crashes_per_day"])
        for place, name in enumerate(COUNTY):
            out.insert(place, name, county[name].iloc[0])
        return out

    return counts.groupBy(*COUNTY).applyInPandas(
        cut, "STATE_ID string, CNTY_ID string, first_month date, last_month date, crashes bigint, crashes_per_day double")
