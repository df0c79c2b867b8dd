"""Run named queries concurrently, since Spark scheduling overhead dominates on small tables."""

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kickstand.plans import catalog

_MAX_CONCURRENT_QUERIES = 6


class ConcurrentQueryRunner:
    """Run each query in its own session and catalog schema to avoid name collisions."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    @contextmanager
    def results(
        self,
        request: pytest.FixtureRequest,
        data_dir: str,
        settings: Mapping[str, str] | None = None,
    ) -> Iterator[dict[str, Future]]:
        """Submit the query for each selected test that uses the requesting fixture.

        Yields futures keyed by query name, which is taken from each test's `name` parameter.
        """
        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
        try:
            yield {
                name: pool.submit(self._run, name, data_dir, settings or {})
                for name in query_names
            }
        finally:
            pool.shutdown(cancel_futures=True)

    def _run(self, name: str, data_dir: str, settings: Mapping[str, str]) -> pa.Table:
        session = self._spark.newSession()
        namespace = f"test_{uuid.uuid4().hex}"
        for key, value in settings.items():
            session.conf.set(key, value)
        session.sql(f"CREATE SCHEMA {namespace}")
        session.catalog.setCurrentDatabase(namespace)
        return catalog()[name](session, data_dir).toArrow()
