"""Hot keys: one row repeated through a third of every table.

The repeated row also makes its crash, unit, make and state hot.  Every job
with a SQL statement must still give DuckDB's answer on such tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashframe.schema import TABLE_NAMES
from crashframe.sources.tables import load_crash_tables
from tests.helpers import assert_same_rows, duck
from tests.test_oracles import PAIRS


@pytest.fixture(scope="module")
def skewed(spark, sf0001, tmp_path_factory):
    out = tmp_path_factory.mktemp("skewed")
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        n = df.count()
        hot = df.orderBy(*df.columns).limit(1)
        copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(max(n // 2, 1))))).drop("_k")
        df.unionByName(copies).repartition(6).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.fixture(scope="module")
def skewed_con(skewed):
    return duck(skewed)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_hot_row_gives_the_same_answer(spark, skewed, skewed_con, job, sql):
    assert_same_rows(job(load_crash_tables(spark, skewed)), sql, skewed_con)
