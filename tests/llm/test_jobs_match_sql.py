import pytest

from feedgate.llm import jobs, jobs_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name", ["benchmark_overlap", "repeated_passages"])
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, sample_dir),
        sample_dir,
        getattr(jobs_sql, name.upper()),
    )
