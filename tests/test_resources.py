"""Test resource metrics read from Spark's event log. The CSV records are synthetic."""

import pytest

from spendlake import cli
from spendlake.layouts import EXPENSES, TENDERS
from spendlake.metrics.resources import ResourceRecorder
from spendlake.runtime import run_in_parallel
from spendlake.sources.stored_table import StoredTable
from tests.support import assert_rows, make_csv_line, collect_rows, write_csv


def make_recorder(spark, tmp_path) -> ResourceRecorder:
    return ResourceRecorder(
        spark, str(tmp_path / "metrics"), str(tmp_path / "resources")
    )


def test_tasks_are_attributed_only_to_their_own_stage_and_run(spark, tmp_path):
    def run_write_job(n_tasks: int) -> None:
        spark.range(0, 1000, 1, n_tasks).write.parquet(str(tmp_path / str(n_tasks)))

    def run_stage(stage_recorder: ResourceRecorder, name: str, n_tasks: int) -> None:
        with stage_recorder.measure_stage(name) as counts:
            run_write_job(n_tasks)
            counts.rows_out = 1000

    recorder = make_recorder(spark, tmp_path)
    other_recorder = make_recorder(spark, tmp_path / "other")
    with recorder.measure_run():
        run_in_parallel(
            spark,
            lambda job: run_stage(*job),
            [(recorder, "a", 3), (recorder, "b", 5), (other_recorder, "a", 7)],
        )
        run_write_job(11)
        with recorder.measure_stage("idle"):
            pass
        with recorder.measure_stage("shuffling"):
            spark.range(0, 1000, 1, 2).repartition(4).write.format("noop").mode(
                "append"
            ).save()
    metrics = recorder.resources_of_run().selectExpr(
        "stage", "n_tasks", "output_bytes > 0", "shuffle_bytes > 0"
    )
    expected = [
        ("a", 3, True, False),
        ("b", 5, True, False),
        ("idle", 0, False, False),
        ("shuffling", 6, False, True),
    ]
    assert_rows(metrics, expected)
    bytes_written = sum(path.stat().st_size for path in (tmp_path / "3").glob("part-*"))
    assert_rows(
        recorder.resources_of_run().filter("stage = 'a'").select("output_bytes"),
        [(bytes_written,)],
    )


def test_failed_run_is_recorded_and_later_load_appends_metrics(spark, tmp_path):
    recorder = make_recorder(spark, tmp_path)
    with pytest.raises(
        ZeroDivisionError
    ), recorder.measure_run(), recorder.measure_stage("doomed"):
        raise ZeroDivisionError(spark.range(0, 9, 1, 2).collect())
    assert_rows(recorder.resources_of_run().select("rows_out", "n_tasks"), [(None, 2)])

    for layout in (EXPENSES, TENDERS):
        write_csv(tmp_path / layout.name / "a.csv", layout, [make_csv_line(layout)])
    paths = [
        str(tmp_path / name)
        for name in ("despesas", "licitacoes", "tables", "metrics", "resources")
    ]
    cli.main(["load", *paths[:3], "--metrics", paths[3], "--resources", paths[4]])
    metrics, resources = (StoredTable.open(spark, path).read() for path in paths[3:])
    assert_rows(
        resources.select("run_id", "stage", "rows_out"),
        collect_rows(metrics.select("run_id", "stage", "rows_out")),
    )
    is_valid = "least(task_seconds, cpu_seconds, input_bytes, output_bytes) > 0 AND skew BETWEEN 1 AND n_tasks"
    assert (resources.count(), resources.filter(is_valid).count()) == (13, 12)
