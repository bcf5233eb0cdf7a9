"""Tests for the load job using files on disk. The malformed files are synthetic."""

import gzip
import os
from datetime import UTC

import pytest

from martwright.entities import CUSTOMERS, SALES
from martwright.errors import MalformedFilesError
from martwright.jobs.load import LoadOptions, OnError, Selection, load_files
from martwright.sources.storage import write_files
from tests.support import (
    to_csv_line,
    csv_text,
    customer,
    hour,
    sale,
    sql_settings,
    values,
)


def test_files_are_discovered_routed_and_logged(warehouse, landing):
    (landing / "old").mkdir()
    for name in ("Customers_SALES.csv", "sales.CSV", "products.csv", "old/sales.csv"):
        (landing / name).write_text(csv_text(SALES, sale(1), sale(1)))
    (landing / "customers.csv").write_text(csv_text(CUSTOMERS, customer(1)))
    (landing / "empty_sales.csv").touch()

    report = load_files(warehouse, hour(1))

    assert report.status == "success"
    assert values(
        report.files, "file_name", "status", "target_table", "rows_loaded"
    ) == [
        ("Customers_SALES.csv", "loaded", "raw_sales", 2),
        ("customers.csv", "loaded", "raw_customers", 1),
        ("empty_sales.csv", "loaded", "raw_sales", 0),
        ("products.csv", "unrouted", None, 0),
        ("sales.CSV", "ignored", None, 0),
    ]
    assert [row.asDict() for row in warehouse.raw(CUSTOMERS).rows().collect()] == [
        customer(1)
    ]
    logged_files = ["Customers_SALES.csv", "customers.csv", "empty_sales.csv"]
    assert values(warehouse.load_log.read(), "file_name", "load_time") == [
        (name, hour(1)) for name in logged_files
    ]

    rerun_report = load_files(warehouse, hour(2))
    assert (
        values(rerun_report.files.filter("status = 'already_loaded'"), "file_name")
        == logged_files
    )
    assert (warehouse.raw(SALES).read().count(), warehouse.load_log.read().count()) == (
        2,
        3,
    )


def test_folder_without_csv_files_is_reported(warehouse, landing):
    (landing / "sales.txt").touch()
    assert load_files(warehouse, hour(1)).status == "no_csv_files"


def test_malformed_file_is_rejected_until_fixed(warehouse, landing):
    (landing / "sales_good.csv").write_text(csv_text(SALES, sale(1)))
    (landing / "sales_bad.csv").write_text(csv_text(SALES, sale(2), " "))
    report = load_files(warehouse, hour(1))
    assert values(report.files, "status", "rows_loaded", "rows_rejected") == [
        ("failed", 0, 1),
        ("loaded", 1, 0),
    ]
    assert values(warehouse.load_log.read(), "file_name") == ["sales_good.csv"]

    rerun_report = load_files(
        warehouse,
        hour(1.5),
        before_logging=lambda: pytest.fail("a file was read again"),
    )
    assert values(rerun_report.files, "status", "rows_rejected") == [
        ("already_loaded", 0),
        ("failed", 1),
    ]
    assert values(warehouse.refused_files.read(), "file_name", "load_time") == [
        ("sales_bad.csv", hour(1))
    ]

    (landing / "sales_bad.csv").write_text(csv_text(SALES, sale(2)))
    load_files(warehouse, hour(2))
    assert values(warehouse.raw(SALES).rows(), "sale_id", "load_time") == [
        (1, hour(1)),
        (2, hour(2)),
    ]


def test_abort_mode_reports_first_malformed_line(warehouse, landing):
    (landing / "sales.csv").write_text(csv_text(SALES, sale(1), "", "1,2"))
    with pytest.raises(
        MalformedFilesError, match="line 4 of sales.csv is malformed: field_count"
    ):
        load_files(warehouse, hour(1), LoadOptions(on_error=OnError.ABORT))
    assert warehouse.raw(SALES).read().isEmpty()
    assert warehouse.load_log.read().isEmpty()


def test_skips_exactly_one_header_line_regardless_of_content(warehouse, landing):
    line = to_csv_line(SALES, sale(1))
    (landing / "sales_headless.csv").write_text(f"{line}\n{line}\n{line}")
    (landing / "sales_blank.csv").write_text(f"\n{line}\n")
    (landing / "sales_marked.csv").write_bytes(f"\ufeff\r\n\r\n{line}\r\n".encode())
    report = load_files(warehouse, hour(1))
    expected = [
        ("sales_blank.csv", 1),
        ("sales_headless.csv", 2),
        ("sales_marked.csv", 1),
    ]
    assert values(report.files, "file_name", "rows_loaded") == expected
    assert (
        values(
            warehouse.raw(SALES).rows().groupBy("file_name").count(),
            "file_name",
            "count",
        )
        == expected
    )


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, warehouse, landing
):
    lines = [
        f"bad {n}" if n % 97 == 0 else "" if n % 50 == 0 else sale(n)
        for n in range(2, 600)
    ]
    (landing / "sales.csv").write_bytes(
        csv_text(SALES, *lines).replace("\n", "\r\n").encode()
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        report = load_files(warehouse, hour(1), LoadOptions(on_error=OnError.SKIP_LINE))

    valid_ids = [line["sale_id"] for line in lines if isinstance(line, dict)]
    assert len(warehouse.raw(SALES).rows().inputFiles()) > 5
    assert values(warehouse.raw(SALES).read(), "sale_id") == valid_ids
    assert values(report.files, "status", "rows_loaded", "rows_rejected") == [
        ("partial", len(valid_ids), 6)
    ]
    rejected = values(
        warehouse.database.read("rejected_sales_lines"), "line_no", "line_text"
    )
    assert rejected == [(line_no, f"bad {line_no}") for line_no in range(97, 600, 97)]


def test_batched_load_preserves_special_characters_in_file_names(warehouse, landing):
    names = sorted(
        [
            "_sales.csv",
            ".sales.csv",
            "%5Fsales.csv",
            "sales 1:2.csv",
            "sales+10% [a]{b,c}*?\\é.csv",
        ]
    )
    for sale_id, name in enumerate(names):
        (landing / name).write_text(csv_text(SALES, sale(sale_id)))
    report = load_files(warehouse, hour(1), LoadOptions(files_per_batch=2))
    assert values(warehouse.raw(SALES).rows(), "sale_id", "file_name") == list(
        enumerate(names)
    )
    assert (
        values(warehouse.load_log.read(), "file_name")
        == values(report.files, "file_name")
        == names
    )


def test_each_batch_is_logged_before_the_next_is_read(warehouse, landing):
    for name, row_count in {
        "sales_a.csv": 1,
        "sales_b.csv": 1,
        "sales_c.csv": 20,
        "sales_d.csv": 1,
    }.items():
        (landing / name).write_text(csv_text(SALES, *map(sale, range(row_count))))
    progress = []

    def record_progress():
        progress.append(
            (warehouse.raw(SALES).read().count(), warehouse.load_log.read().count())
        )

    load_files(
        warehouse,
        hour(1),
        LoadOptions(bytes_per_batch=500),
        before_logging=record_progress,
    )
    assert progress == [(2, 0), (22, 2), (23, 3)]


def test_loads_gzip_compressed_files(warehouse, landing):
    row = sale(1, amount="-12.34", region="Amérique", file_name="_sales.csv.gz")
    (landing / "_sales.csv.gz").write_bytes(
        gzip.compress(csv_text(SALES, row).encode())
    )
    load_files(warehouse, hour(1), LoadOptions(suffix=".csv.gz"))
    assert [
        loaded_row.asDict() for loaded_row in warehouse.raw(SALES).rows().collect()
    ] == [row]


def test_logged_file_is_reloaded_only_on_request(warehouse, landing):
    def upload(sale_id, modified_at):
        (landing / "sales.csv").write_text(csv_text(SALES, sale(sale_id)))
        os.utime(
            landing / "sales.csv", (0, modified_at.replace(tzinfo=UTC).timestamp())
        )

    def load(run_hour, selection):
        load_files(warehouse, hour(run_hour), LoadOptions(selection=selection))
        return values(warehouse.raw(SALES).read(), "sale_id")

    upload(1, hour(0))
    assert load(1, Selection.NEW) == [1]
    upload(2, hour(2))
    assert load(3, Selection.NEW) == [1]
    assert load(4, Selection.CHANGED) == [1, 2]
    assert load(5, Selection.CHANGED) == [1, 2]
    assert load(6, Selection.ALL) == [1, 2, 2]
    assert values(warehouse.load_log.read(), "load_time") == [hour(1), hour(4), hour(6)]


def test_write_files_preserves_exact_bytes(spark, tmp_path):
    contents = {"a.csv": "\ufeffé\r\nno line end", "sub/_b %41.csv": ""}
    write_files(
        spark.createDataFrame(contents.items(), "name STRING, text STRING"),
        f"file:{tmp_path}/out #1",
    )
    output_dir = tmp_path / "out #1"
    files = [path for path in output_dir.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(output_dir)): path.read_bytes().decode() for path in files
    } == contents


def test_write_files_rejects_path_traversal(spark, tmp_path):
    upload_df = spark.createDataFrame(
        [("../escaped.csv", "")], "name STRING, text STRING"
    )
    with pytest.raises(Exception, match="is not a path below"):
        write_files(upload_df, f"file:{tmp_path}/landing")
    assert not (tmp_path / "escaped.csv").exists()
