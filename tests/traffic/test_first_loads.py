"""Tests for an initial load that is large enough to be bucketed."""

from pyspark.sql import DataFrameWriter

from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings
from tests.support import index_by_key, get_physical_plan, spark_settings


def test_writes_documents_without_repartitioning_by_bucket(
    spark, source, expected, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("reelindex.storage.keyed_table.BUCKET_BYTES", 50_000)
    service = SyncService(SyncSettings.in_folder(source, str(tmp_path)))
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        service.run_cycle()
    assert service.documents.writes.live()[0].buckets > 1
    assert index_by_key(service.documents.read()) == expected
    assert plans and not any("hashpartitioning(_bucket" in plan for plan in plans)
