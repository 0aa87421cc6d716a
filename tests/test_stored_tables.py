import pytest
from pyspark.errors import AnalysisException

from relayflow.plans import outbox, relay


def test_jobs_leave_their_table_and_replace_none(spark, sf0001, tmp_path):
    out = str(tmp_path)
    for job, table in ((relay.frame_quarantine, "quarantine"), (relay.ingest_frames, "envelopes")):
        rows = job(spark, sf0001, out)
        assert 0 < rows.count() == spark.read.parquet(f"{out}/{table}").count()
    with pytest.raises(AnalysisException):
        outbox.outbox_quarantine(spark, sf0001, out)


def test_merged_table_writes_few_rows_again(spark, tmp_path):
    from pyspark.sql import functions as F

    from relayflow.sources.versioned import MergedTable

    table = MergedTable(spark, str(tmp_path / "t"), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for i in range(8):
        table.add(spark.createDataFrame([(i, 1), (-1, 1)], "k long, n long"), table.applied() | {f"b{i}"})
    assert {tuple(r) for r in table.read().collect()} == {(-1, 8), *((i, 1) for i in range(8))}
    assert table.applied() == {f"b{i}" for i in range(8)}
    written = sum(spark.read.parquet(f"{tmp_path}/t/v={v}/data").count() for v in range(1, 9))
    assert written == 4 * 2 + 2 * 3 + 5 + 9  # the whole table each time would be 44
    table.replace(table.read().where("k < 0"), table.applied())
    assert [tuple(r) for r in table.read().collect()] == [(-1, 8)]
