"""Retention of workers against its SQL."""

from __future__ import annotations

import pytest

from payweek import schemas
from payweek.plans.retention import AGENCY_RETENTION_SQL, agency_retention_cohorts, run_agency_retention_cohorts
from tests.conftest import data_dir
from tests.helpers import differences, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_cohorts_equal_their_sql(spark, scale):
    found = run_agency_retention_cohorts(spark, data_dir(scale)).toPandas()
    assert not differences(found, duck(AGENCY_RETENTION_SQL, data_dir(scale)))
    first = found[found.week_no == 0]
    assert (first.started == first.active).all() and (first.started == first.staying).all() and (found.active <= found.staying).all()


def test_no_punches(spark):
    assert agency_retention_cohorts(spark.createDataFrame([], schemas.PUNCHES)).count() == 0
