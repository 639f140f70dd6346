"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from blotter.plans import  enriched as E
from blotter.plans import  splits as S

ORDERED = [
    (E.sort_by_count, E.SORT_BY_COUNT_SQL),
    (E.sort_by_count_ascending, E.SORT_BY_COUNT_ASCENDING_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_job_order_matches_reference_sql(spark, sf001, duck001, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    want = [tuple(r) for r in duck001.execute(sql).fetchall()]
    assert got == want
