"""Every job on tables without rows."""

from __future__ import annotations

import inspect

import pytest

from redress.plans import api, complaints, dashboard, documents, models, reports
from redress.sources.tables import SCHEMAS
from redress.streaming import dashboard as stream_dashboard
from redress.streaming import documents as stream_documents
from redress.streaming import status as stream_status

JOBS = sorted({
    job for module in (api, complaints, dashboard, documents, models, reports, stream_dashboard, stream_documents, stream_status)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"] and not name.startswith("_")
}, key=lambda job: f"{job.__module__}.{job.__name__}")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_job_runs_without_rows(spark, empty, job):
    job(spark, empty).collect()
