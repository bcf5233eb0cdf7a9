"""End-to-end tests for the main job, from input files to the mart, via the Python API and the CLI."""

import pytest

from martwright import cli
from martwright.entities import CUSTOMERS, SALES
from martwright.errors import OutOfOrderRun
from martwright.jobs.main import STEPS, run
from martwright.session import make_unique_name
from martwright.warehouse.catalog import Warehouse
from tests.odd_export import write_export
from tests.support import csv_text, customer, hour, raw, sale, values


def test_downstream_steps_run_without_input_files(spark, warehouse):
    warehouse.raw(SALES).append(raw(spark, SALES, [sale(1)]))
    warehouse.raw(CUSTOMERS).append(raw(spark, CUSTOMERS, [customer(1)]))
    report = run(warehouse, hour(2))
    assert (report.load.status, report.total_count) == ("no_csv_files", 1)
    with pytest.raises(OutOfOrderRun):
        run(warehouse, hour(2))


def test_job_recovers_from_interruption_after_each_write(spark, warehouse, landing):
    def reopen_warehouse():
        return Warehouse(spark, warehouse.database.name, warehouse.location)

    def interrupt_after(last_step):
        def after_step(step):
            if step == last_step:
                raise InterruptedError

        return after_step

    (landing / "sales.csv").write_text(
        csv_text(SALES, sale(1), sale(2, customer_id=9), sale(3, amount=None))
    )
    (landing / "customers.csv").write_text(csv_text(CUSTOMERS, customer(1)))
    for step in STEPS:
        with pytest.raises(InterruptedError):
            run(reopen_warehouse(), after_step=interrupt_after(step))

    assert values(warehouse.raw(SALES).read(), "sale_id") == [1, 1, 2, 2, 3, 3]
    assert values(warehouse.load_log.read(), "file_name") == [
        "customers.csv",
        "sales.csv",
    ]
    assert values(warehouse.clean(SALES).rows(), "sale_id") == [1, 2]
    assert values(warehouse.refused(SALES).rows(), "sale_id") == [3]
    assert values(warehouse.mart.rows(), "sale_id") == [1]

    files = [sorted(table.rows().inputFiles()) for table in warehouse.main_tables()]
    assert run(reopen_warehouse()).merges == {}
    assert [
        sorted(table.rows().inputFiles()) for table in warehouse.main_tables()
    ] == files


@pytest.fixture
def command(spark, landing, capsys):
    """Run a CLI command at the given hour and return its output. Each call rediscovers tables, like a new process."""

    def run_command(at, *args, status=0):
        common_args = [
            "--location",
            str(landing.parent),
            "--database",
            make_unique_name("test"),
            "--now",
            hour(at).isoformat(),
        ]
        assert cli.main([*common_args, *args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_cli_workflow_from_setup_to_recovery(command, landing):
    command(0, "setup")
    (landing / "sales.csv").write_text(csv_text(SALES, sale(1), sale(2, region="Asia")))
    (landing / "customers.csv").write_text(csv_text(CUSTOMERS, customer(1)))
    assert "total_count: 2" in command(1, "run")

    (landing / "customers_2.csv").write_text(
        csv_text(CUSTOMERS, customer(1, 2, last_name='"Reed, Jr."'))
    )
    assert "1 files failed" in command(2, "run")
    assert "customers_clean: {'update': 1}" in command(3, "run", "--quoted")

    assert command(4, "mart", "--role", "ASIA").count("Reed, Jr.") == 1
    assert (
        command(
            4, "mart", "--role", "ACCOUNTADMIN", "--as-of", hour(2).isoformat()
        ).count("Stone")
        == 2
    )
    assert "customers_2.csv" in command(4, "check", "--role", "EUROPE")
    assert "field_count" in command(4, "dry-run")
    assert "ASIA\tsecure_sales_mart\t1\t5.00" in command(4, "totals")
    assert "Stone" in command(4, "past", "customers", "--seconds-ago", "7200")
    assert "SALES_CLEAN_CLONE_20250101_040000" in command(4, "snapshot")
    assert "already exists" in command(4, "snapshot", status=1)
    assert "sales_clean_restored" in command(4, "restore", "sales")
    assert "sales_clean_restored" in command(5, "restore", "sales")
    assert "customers_clean_history" in command(999, "expire")
    assert "total_count: 2" in command(1000, "recover", hour(4).isoformat())


def test_cli_stream_resumes_after_backfill(command, landing, tmp_path):
    load_log = [{"file_name": "sales.csv", "load_time": hour(1)}]
    export_dir = write_export(
        tmp_path, [sale(1, region="Oceania")], [customer(1)], [], load_log, []
    )
    assert "total_count: 1" in command(2, "backfill", str(export_dir))
    (landing / "sales.csv").write_text(csv_text(SALES, sale(2)))
    (landing / "sales_new.csv").write_text(
        csv_text(SALES, sale(1, region="Tied"), sale(3, region="Oceania"))
    )
    assert "total_count: 2" in command(3, "stream")
    command(3, "grant", "PACIFIC", "Oceania")
    assert command(3, "mart", "--role", "PACIFIC").count("Oceania") == 2
