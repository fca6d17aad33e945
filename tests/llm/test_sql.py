"""Compare jobs that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from knotwork.llm import jobs, sql
from tests.compare import assert_rows

STATEMENTS = {
    jobs.contamination_report: sql.CONTAMINATION_REPORT,
    jobs.documents_without_boilerplate: sql.DOCUMENTS_WITHOUT_BOILERPLATE,
    jobs.exact_copy_groups: sql.EXACT_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(STATEMENTS[job])
    actual = job(spark, corpus_dir)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())
