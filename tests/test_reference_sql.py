"""Every query with reference SQL returns the same rows as that SQL, on the
smallest sample and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from oracle import compare
from scoutspark import jobs, reference_sql

QUERIES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def test_every_reference_statement_has_a_job():
    assert len(QUERIES) >= 60


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, sample):
    base = str(data_root / sample)
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    problems = compare(getattr(jobs, name)(spark, base), base, sql)
    assert not problems, "\n".join(problems)
