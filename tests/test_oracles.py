"""Every job with reference SQL matches DuckDB on the same Parquet tables."""

import pytest

from logsift.plans import activity_jobs, flow_jobs, gateway_jobs, request_jobs
from tests.oracle import assert_same

ORDERED = {"sort_sequences", "preview_chunks", "top_risky_users", "flow_class_counts"}
# Answer keys that point at no event are rare; the small tables hold none.
MAY_BE_EMPTY = {"orphan_answer_keys"}


def _cases():
    for module in (activity_jobs, flow_jobs, gateway_jobs, request_jobs):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                yield pytest.param(module, name, getattr(module, attr), id=name)


CASES = list(_cases())


@pytest.mark.parametrize("module,name,sql", CASES)
def test_matches_reference_sql(spark, sf001, module, name, sql):
    got = assert_same(getattr(module, name)(spark, sf001), sql, sf001, ordered=name in ORDERED)
    assert got or name in MAY_BE_EMPTY, "empty result"


@pytest.mark.parametrize("module,name,sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, module, name, sql):
    assert_same(getattr(module, name)(spark, odd_dir), sql, odd_dir, ordered=name in ORDERED)
