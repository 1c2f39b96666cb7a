"""Tests that every job handles empty input tables."""

import pytest

from matinee.jobs import all_jobs
from matinee.sources.delimited import TEXT_LAYOUTS
from tests.support import write_tables

JOBS = all_jobs()
FIXED_ROW_COUNTS = {
    "model_quality": 1,
    "stored_model_error": 1,
    "release_rating_model": 1,
    "tune_rating_model": 6,
    "tune_viewing_model": 8,
    "approx_user_quantiles": 14,
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for layout in TEXT_LAYOUTS.values():
        (data_dir / layout.file_name).write_text(
            layout.separator.join(layout.fields) + "\n"
        )
    return write_tables(data_dir)


@pytest.mark.sweep
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_empty_tables(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).collect()) == FIXED_ROW_COUNTS.get(name, 0)
