"""Test that every query with a reference SQL statement returns the same result as that statement.

Spark scheduling overhead dominates on data this small, so each test class runs its queries concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from registry_lake.cli import available_queries
from tests.helpers import LARGE_DATA_SETTINGS, SQL_FILES, assert_matches_sql

QUERIES = available_queries()


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Yield a future per selected query that runs the class's ``check`` on its ``dataset`` in a separate session."""
    data_dir = request.getfixturevalue(request.cls.dataset)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(request.cls.check, spark.newSession(), data_dir, name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


class TestSampleData:
    dataset = "sample"

    @staticmethod
    def check(spark, data_dir, name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    @pytest.mark.parametrize("name", SQL_FILES)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()


class TestEdgeCaseData:
    dataset = "awkward"

    @staticmethod
    def check(spark, data_dir, name):
        for setting, value in LARGE_DATA_SETTINGS.items():
            spark.conf.set(setting, value)
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    @pytest.mark.parametrize("name", SQL_FILES)
    def test_matches_sql_with_large_data_settings(self, outcomes, name):
        outcomes[name].result()


class TestEmptyData:
    dataset = "empty"

    @staticmethod
    def check(spark, data_dir, name):
        return len(QUERIES[name](spark, data_dir).collect())

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_only_fixed_rows(self, outcomes, name):
        fixed_row_counts = {
            "stage_row_counts": 5,
            "layer_tables": 54,
            "column_profile": 18,
            "text_cleaning_loss": 10,
            "approx_distinct_partners": 1,
        }
        assert outcomes[name].result() == fixed_row_counts.get(name, 0)
