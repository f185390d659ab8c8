"""Test incremental I/O and event-time handling in the streaming jobs. All records are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest

from spendlake.filesystem import HadoopDirectory
from spendlake.metrics.event_log import logging_events, read_tasks
from spendlake.sources.dataset import SCHEMAS
from spendlake.sources.stored_table import StoredTable
from spendlake.streaming.deliveries import DeliverySessionizer
from spendlake.streaming.monthly_spend import MonthlySpend
from spendlake.streaming.supplier_dimension import SupplierDimension
from tests.support import assert_rows, make_df, record

MONDAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.fixture
def inboxes(tmp_path) -> dict[str, str]:
    for name in SCHEMAS:
        (tmp_path / name).mkdir()
    return {name: str(tmp_path / name) for name in SCHEMAS}


@pytest.fixture
def deliver(spark, inboxes):
    return lambda table, *rows: make_df(spark, SCHEMAS[table], rows).write.parquet(
        inboxes[table], mode="append"
    )


@pytest.fixture
def opener(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda job_type, source: lambda: job_type(
        spark, source, str(tmp_path / "job")
    )


def test_small_expense_batch_writes_incrementally_and_avoids_full_scan(
    spark, opener, inboxes, deliver
):
    job = opener(MonthlySpend, inboxes["despesas"])()
    deliver("despesas", *[record(record_id) for record_id in range(100_000)])
    job.catch_up()
    initial_folders = job.versions.folders()
    correction = record(900_000, num_empenho="7")
    deliver("despesas", correction, record(8))
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert [
        state["operatorName"] for state in query.lastProgress["stateOperators"]
    ] == ["stateStoreSave"]
    assert job.versions.read().count() == 100_001 and set(initial_folders) < set(
        job.versions.folders()
    )
    assert_rows(job.totals.read().select("n_empenhos"), [(100_000,)])

    with HadoopDirectory(spark, job.folder).temporary_child() as log_dir:
        with logging_events(spark, log_dir):
            assert (
                job.stored_versions(make_df(spark, SCHEMAS["despesas"], [correction]))
                .first()
                .id_registro
                == 900_000
            )
        assert (
            read_tasks(spark, log_dir).groupBy().sum("input_rows").first()[0] < 25_000
        )


def test_small_supplier_batch_writes_incrementally_without_reading_table(
    opener, inboxes, deliver
):
    class WriteOnlyTable(StoredTable):
        def read_folders(self, folders):
            raise AssertionError("the batch read the table")

    job = opener(SupplierDimension, {"despesas": inboxes["despesas"]})()
    readable_table = job.table
    job.table = WriteOnlyTable(
        readable_table.spark,
        readable_table.path,
        readable_table.schema,
        readable_table.partition_by,
    )
    deliver(
        "despesas",
        *[record(record_id, doc_fornecedor=str(record_id)) for record_id in range(500)],
    )
    job.catch_up()
    initial_folders = readable_table.folders()
    deliver(
        "despesas",
        record(900, num_empenho="7", doc_fornecedor="7", nome_fornecedor="named"),
    )
    job.catch_up()
    assert readable_table.read().count() == 501 and set(initial_folders) < set(
        readable_table.folders()
    )


def test_excessively_late_record_is_quarantined(opener, inboxes, deliver):
    job = opener(DeliverySessionizer, inboxes["despesas"])()
    deliver("despesas", record(1, recebido_em=MONDAY + timedelta(hours=5)))
    job.catch_up()
    deliver(
        "despesas",
        record(2, recebido_em=MONDAY),
        record(3, recebido_em=MONDAY + timedelta(hours=4.75)),
    )
    job.advance_clock()
    job.catch_up()
    assert_rows(job.deliveries.read().select("n_records"), [(2,)])
    assert_rows(job.disordered.read(), [(2, "u", MONDAY)])


def test_records_at_or_before_unix_epoch_are_sessionized(opener, inboxes, deliver):
    epoch = datetime.fromtimestamp(0, timezone.utc)
    job = opener(DeliverySessionizer, inboxes["despesas"])()
    deliver(
        "despesas",
        record(1, recebido_em=epoch - timedelta(minutes=5)),
        record(2, recebido_em=epoch),
    )
    job.advance_clock()
    job.catch_up()
    assert_rows(
        job.deliveries.read(), [("u", epoch - timedelta(minutes=5), epoch, 2, 0)]
    )
