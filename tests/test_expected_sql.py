"""Every catalogue job with an exact result equals its expected SQL."""

from __future__ import annotations

import pytest

from rowpair.plans import catalog_jobs
from rowpair.plans.expected_sql import EXPECTED_SQL
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, name, dataset):
    tables_dir = request.getfixturevalue(dataset)
    df = getattr(catalog_jobs, name)(spark, tables_dir)
    assert_same_rows(df, EXPECTED_SQL[name], tables_dir)
