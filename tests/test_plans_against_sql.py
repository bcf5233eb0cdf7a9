"""Check that every deterministic plan returns exactly the same result as its reference SQL in DuckDB.

Each plan runs on the sample tables, and on edge-case rows with broadcasts disabled and a DST-observing time zone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from martwright.plans.scratch import drop_scratch_warehouses
from tests.odd_export import write_edge_case_export
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, sql_settings

AREAS = "operations streams loading merging history learning access reporting checks cleaning".split()

PLANS = {
    name: (plan, sql)
    for area in AREAS
    for name, plan in getmembers(import_module(f"martwright.plans.{area}"), isfunction)
    if (
        sql := getattr(
            import_module(f"martwright.plans.{area}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since a single small plan leaves most cores idle."""
    edge_case_settings = {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    }
    exports = {
        "sample": (data_dir / "sf0.001", {}),
        "odd": (
            write_edge_case_export(tmp_path_factory.mktemp("odd")),
            edge_case_settings,
        ),
    }

    def compare(name, export):
        (plan, sql), (export_dir, settings), session = (
            PLANS[name],
            exports[export],
            spark.newSession(),
        )
        with sql_settings(session, settings):
            assert_matches_sql(plan(session, str(export_dir)), export_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["export"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)
    drop_scratch_warehouses()


@pytest.mark.parametrize("export", ["sample", "odd"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(comparisons, name, export):
    comparisons[name, export].result()
