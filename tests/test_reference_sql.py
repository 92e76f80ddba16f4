"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from packshift import entrypoints
from packshift.reference_sql import BY_JOB
from support import assert_same_rows


@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_matches_reference_sql(spark, sf001, job):
    assert_same_rows(getattr(entrypoints, job)(spark, sf001), sf001, BY_JOB[job])


@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_matches_reference_sql_on_odd_rows(spark, odd, job):
    assert_same_rows(getattr(entrypoints, job)(spark, odd), odd, BY_JOB[job])
