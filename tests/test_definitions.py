"""Check that every job with a SQL definition matches it on sample, edge-case and empty inputs."""

from concurrent.futures import Future
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugecast.plans.catalog import all_jobs
from gaugecast.plans.definitions import all_definitions
from tests.support import assert_same_rows, run_sql

DEFINITIONS = all_definitions()


@pytest.fixture(scope="module")
def empty(odd, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(
    request, pool, spark, cramped, small, odd, empty
) -> dict[tuple[str, str], Future]:
    """Submit the job and its SQL definition for each selected test, returning futures of (actual, expected)."""
    inputs = {"sample": (spark, small), "odd": (cramped, odd), "empty": (spark, empty)}

    def run_job_and_sql(name: str, tables: str) -> tuple[pa.Table, pa.Table]:
        session, data_dir = inputs[tables]
        return all_jobs()[name](session, data_dir).toArrow(), run_sql(
            data_dir, DEFINITIONS[name]
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    return {
        (case["name"], case["tables"]): pool.submit(run_job_and_sql, **case)
        for case in cases
    }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(results, name, tables):
    if (name, tables) == ("process_blocks_to_dumps", "empty"):
        with pytest.raises(ValueError, match="uncovered"):
            results[name, tables].result()
        return
    actual, expected = results[name, tables].result()
    assert actual.column_names == expected.column_names
    assert bool(expected.num_rows) == (tables != "empty")
    assert_same_rows(actual, expected)
