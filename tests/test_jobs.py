"""Test every job that has an exact expected result against its SQL specification."""

from __future__ import annotations

import pytest

from smeltery.jobs.registry import JOBS
from smeltery.jobs.specifications import (
    load_specification,
    list_jobs_with_specification,
)
from smeltery.operators import components
from tests import awkward_feeds
from tests.support import assert_matches_sql, generated_source_dir, worked_ahead


@pytest.fixture(scope="module")
def cases(spark, as_if_large, awkward, empty, tmp_path_factory):
    """Map each test case to its Spark session and source directory."""
    tables = awkward_feeds.tables(seed=2, null_keys=True)
    multipart_dir = tmp_path_factory.mktemp("in_parts")
    for part in range(2):
        awkward_feeds.write_part(multipart_dir, tables, part, of=2)
    return {
        "generated": (spark, generated_source_dir("sf0.001")),
        "awkward": (spark, awkward),
        "as_if_large": (as_if_large, str(multipart_dir)),
        "empty": (spark, empty),
    }


@pytest.fixture(scope="module")
def comparisons(request, cases):
    def compare_with_specification(job, case):
        session, source_dir = cases[case]
        assert_matches_sql(
            JOBS[job](session, source_dir), source_dir, load_specification(job)
        )

    # PySpark's setup for its first streaming query is not thread-safe, so run one up front.
    if any("stream_" in item.name for item in request.session.items):
        JOBS["stream_silver_sales"](*cases["empty"])
    with worked_ahead(request, compare_with_specification) as futures:
        yield futures


@pytest.mark.parametrize("job", list_jobs_with_specification())
@pytest.mark.parametrize("case", ["generated", "awkward", "as_if_large", "empty"])
def test_job_matches_its_specification(comparisons, job, case):
    comparisons[job, case].result()


@pytest.mark.parametrize(
    "job", ["customer_identity_clusters", "customer_golden_record"]
)
def test_clusters_are_unchanged_when_edges_span_many_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 3)
    source_dir = generated_source_dir("sf0.001")
    assert_matches_sql(
        JOBS[job](spark, source_dir), source_dir, load_specification(job)
    )


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
