"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from harmonia.plans.reference_sql import REFERENCES, reference_job, reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_matches_reference_sql(spark, root, con, name):
    cols, actual = rows_of_spark(reference_job(name)(spark, root))
    ref_cols, expected = rows_of_duck(con, reference_sql(name))
    assert cols == ref_cols
    assert actual == expected, diff(expected, actual)
