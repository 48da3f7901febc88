"""Every report that has DuckDB reference SQL must agree with it, on regular and odd tables."""

import pytest

import compare
from schoolpulse import jobs
from schoolpulse.plans import reference_sql

NAMES = reference_sql.available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, compare.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, source, name):
    folder, con = source
    job = getattr(jobs, name)
    problems = compare.diff(job(spark, folder), con, reference_sql.sql_for(name))
    assert not problems, "\n".join(problems)


def test_sessions_of_the_whole_table_match_too(spark, source):
    folder, con = source
    problems = compare.diff(jobs.ping_sessions_frame(spark, folder), con, reference_sql.sql_for("ping_sessions"))
    assert not problems, "\n".join(problems)
