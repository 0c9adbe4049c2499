"""Check that each job expressible in SQL exactly matches its DuckDB reference query on the same tables."""

import pytest

from reelindex.plans import (
    analysis,
    analysis_sql,
    browse,
    browse_sql,
    bulk,
    bulk_sql,
    changes,
    changes_sql,
    documents,
    documents_sql,
    graph,
    graph_sql,
    quality,
    quality_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    sync,
    sync_sql,
)
from tests.support import Catalogue, assert_same_rows, build_job_sql_params

JOBS_WITH_REFERENCE_SQL = build_job_sql_params(
    (analysis, analysis_sql),
    (browse, browse_sql),
    (bulk, bulk_sql),
    (changes, changes_sql),
    (documents, documents_sql),
    (graph, graph_sql),
    (quality, quality_sql),
    (search, search_sql),
    (streams, streams_sql),
    (sync, sync_sql),
)


@pytest.mark.parametrize(("job", "statement"), JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, catalogue, job, statement):
    assert_same_rows(job(spark, catalogue.folder), catalogue.query(statement))


def test_incremental_sync_matches_reference_sql_on_sample_catalogue(spark, test_data):
    sample = Catalogue(test_data / "sf0.01")
    assert_same_rows(
        sync.incremental_sync(spark, sample.folder),
        sample.query(sync_sql.INCREMENTAL_SYNC),
    )
