"""Every query with a reference statement returns the same rows as it."""

import os

import pytest

from salesmart import jobs
from salesmart.plans import reference_sql
from tests.compare import assert_same_rows, write_layers

# Queries whose input has to be staged over time; they are checked elsewhere.
STAGED = {"refresh_restart_after_stop", "streaming_sales_ingest", "streaming_daily_sales", "incremental_sales_upsert",
          "incremental_gold_refresh"}
NAMES = [n for n in reference_sql.query_names() if n not in STAGED]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} extracts")
    with jobs.shared_contexts():
        yield path


@pytest.fixture(scope="module")
def layers(spark, source_dir, tmp_path_factory):
    return write_layers(spark, source_dir, str(tmp_path_factory.mktemp("layers")))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, source_dir, layers, name):
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, reference_sql.statement(name), source_dir, layers)
