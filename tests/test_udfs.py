"""JVM functions: compiled, added to the running session, called from SQL and columns."""

from __future__ import annotations

import pytest

from tessera.functions import jvm_udfs
from tessera.plans import udfs as U
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(U.add_one_udf_sql, U.ADD_ONE_SQL), (U.add_one_udf_column, U.ADD_ONE_SQL),
                                     (U.constant_udf, U.CONSTANT_UDF_SQL)])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_null_and_long_inputs(spark):
    jvm_udfs.register(spark, "plus_one_t", jvm_udfs.JAVA_CLASSES["AddOne"])
    rows = spark.sql("SELECT plus_one_t(CAST(x AS INT)) AS y FROM VALUES (41L), (NULL), (-1L) AS t(x)").collect()
    assert [r.y for r in rows] == [42, None, 0]
