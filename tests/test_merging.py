"""Test merges into the clean tables and the mart with explicit cases and a brute-force reference model."""

from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martwright.entities import CUSTOMERS, SALES
from martwright.errors import OutOfOrderRun, RequiredColumnMissing
from martwright.jobs.clean import merge_batch, merge_pending, upsert_newer
from martwright.jobs.mart import merge_mart
from martwright.jobs.rebuild import backfill
from martwright.jobs.recovery import expire_history
from martwright.operators.merging import replay_history
from martwright.warehouse.tables import RETENTION, RunTable
from tests.odd_export import RUN_TIMES, random_sale
from tests.support import customer, hour, raw, sale, values


def merge(warehouse, run_hour, *rows, entity=SALES, strict=False):
    return merge_batch(
        warehouse,
        entity,
        raw(warehouse.spark, entity, rows),
        hour(run_hour),
        strict=strict,
    )


def expected_history(rows):
    """Return the expected (commit time, *values) tuples by re-ranking all rows loaded up to each run."""

    def sort_key(row):
        tiebreakers = [(row[name] is not None, row[name]) for name in SALES.attributes]
        return (row["last_updated"] is None, row["last_updated"], tiebreakers)

    valid = [
        row
        for row in rows
        if None not in map(row.get, SALES.needed) and (row["discount_applied"] or 0) > 0
    ]
    stored, history = {}, set()
    for run in sorted({row["load_time"] for row in rows}):
        latest_by_key = {
            row["sale_id"]: row
            for row in sorted(valid, key=sort_key)
            if row["load_time"] <= run
        }
        for key, row in latest_by_key.items():
            is_change = key not in stored or (
                stored[key]
                and row["last_updated"]
                and row["last_updated"] > stored[key]
            )
            if is_change and None not in map(row.get, SALES.required):
                stored[key] = row["last_updated"]
                history.add(
                    (
                        run,
                        *(
                            max(row[name], 0) if name == "amount" else row[name]
                            for name in SALES.columns
                        ),
                    )
                )
    return history


def written(history_df):
    return set(values(history_df, "committed_at", *SALES.columns))


def test_merge_replaces_entire_row_only_with_strictly_newer_version(warehouse):
    merge(warehouse, 1, sale(1, 5), sale(2, 5), sale(3, 5), sale(4, 5))
    report = merge(
        warehouse,
        2,
        sale(1, 4, region="x"),
        sale(2, 5, region="x"),
        sale(3, 6, region=None),
        sale(5, 0),
    )
    expected = [(1, "Europe"), (2, "Europe"), (3, None), (4, "Europe"), (5, "Europe")]
    assert values(warehouse.clean(SALES).read(), "sale_id", "region") == expected
    assert report.counts == {"insert": 1, "update": 1, "unchanged": 2}


def test_version_with_null_timestamp_blocks_later_updates_even_if_not_stored(warehouse):
    merge(warehouse, 1, sale(1, None, amount=1), sale(2, 1, amount=1))
    merge(warehouse, 2, sale(2, None, amount=2))
    merge(warehouse, 3, sale(1, 9, amount=3), sale(2, 9, amount=3))
    assert values(warehouse.clean(SALES).read(), "amount") == [1, 1]
    assert values(warehouse.refused(SALES).read(), "sale_id", "action", "reasons") == [
        (2, "blocked", "last_updated")
    ]


def test_rejected_version_is_recorded_once_and_blocks_older_versions(warehouse):
    merge(warehouse, 1, sale(1, 5, amount=None, store_id=None), sale(1, 1))
    merge(warehouse, 2, sale(1, 4), sale(1, 5, amount=None, store_id=None))
    assert warehouse.clean(SALES).read().isEmpty()
    assert values(warehouse.refused(SALES).rows(), "load_time", "reasons") == [
        (hour(1), "store_id,amount")
    ]
    merge(warehouse, 3, sale(1, 6))
    assert values(warehouse.clean(SALES).read(), "last_updated") == [hour(6)]


def test_expiry_drops_resolved_rejections_and_unresolved_ones_still_block(warehouse):
    merge(warehouse, 1, *(sale(key, 5, amount=None) for key in (1, 2, 3)), sale(4, 1))
    merge(warehouse, 2, sale(1, 6), sale(4, None))
    merge(warehouse, 3, sale(3, 6))
    expire_history(warehouse, hour(2) + RETENTION)
    # Sale 3 was resolved after the retention cutoff, so its rejection is still needed to roll back that run.
    retained_rejections = [
        (2, "refused", hour(1)),
        (3, "refused", hour(1)),
        (4, "blocked", hour(2)),
    ]
    assert (
        values(warehouse.refused(SALES).rows(), "sale_id", "action", "load_time")
        == retained_rejections
    )
    assert (
        sum("sales_clean_refused" in folder for folder in warehouse.unused_folders())
        == 2
    )
    merge(warehouse, 4, sale(1, 4), sale(2, 4), sale(4, 9))
    expected = [(1, hour(6)), (3, hour(6)), (4, hour(1))]
    assert values(warehouse.clean(SALES).read(), "sale_id", "last_updated") == expected


def test_strict_merge_is_atomic(warehouse):
    merge(warehouse, 1, sale(1, 2), sale(1, 1, amount=None), strict=True)
    with pytest.raises(RequiredColumnMissing, match="1 of 2 changes"):
        merge(
            warehouse,
            2,
            sale(1, 0, amount=None),
            sale(2),
            sale(3, product_id=None),
            strict=True,
        )
    assert warehouse.clean(SALES).runs() == [hour(1)]
    assert values(warehouse.clean(SALES).read(), "sale_id") == [1]


def test_reapplying_batch_is_idempotent(spark, warehouse):
    merge(warehouse, 1, sale(1), sale(2, None))
    merge(warehouse, 2, sale(1), sale(2, None))
    upsert_newer(warehouse, SALES, raw(spark, SALES, [sale(1), sale(2, None)]), hour(3))
    assert values(warehouse.clean(SALES).rows(), "committed_at") == [hour(1), hour(1)]


def test_merge_rejects_out_of_order_run(warehouse):
    merge(warehouse, 2, sale(1))
    with pytest.raises(OutOfOrderRun):
        merge(warehouse, 2, sale(2))


def test_next_merge_recovers_from_failed_rejection_table_write(
    spark, warehouse, monkeypatch
):
    def fail_write(*_args):
        raise OSError("storage went away")

    warehouse.raw(SALES).append(
        raw(
            spark,
            SALES,
            [sale(1, 5, run=1, amount=None), sale(2, run=1), sale(1, 4, run=2)],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.refused(SALES), RunTable.add_run.__name__, fail_write)
        merge_pending(warehouse, SALES, hour(1))
    merge_pending(warehouse, SALES, hour(2))
    assert values(warehouse.clean(SALES).rows(), "sale_id", "committed_at") == [
        (2, hour(1))
    ]
    assert values(warehouse.refused(SALES).read(), "sale_id") == [1]


def test_mart_handles_late_arriving_and_updated_customers_without_deletes(warehouse):
    def run_merges(run_hour, sales=(), customers=()):
        for entity, rows in ((SALES, sales), (CUSTOMERS, customers)):
            if rows:
                merge(warehouse, run_hour, *rows, entity=entity)
        merge_mart(warehouse, hour(run_hour))
        return values(warehouse.mart.read(), "sale_id", "customer_id", "last_name")

    assert run_merges(1, sales=[sale(1), sale(2)]) == []
    assert run_merges(2, customers=[customer(1)]) == [(1, 1, "Stone"), (2, 1, "Stone")]
    assert run_merges(
        3, [sale(2, 2, customer_id=9)], [customer(1, 2, last_name="Reed")]
    ) == [(1, 1, "Reed"), (2, 1, "Stone")]
    run_merges(
        4,
        [sale(1, 2, amount=7)],
        [customer(1, 3, last_name="Reed", email="new@example.invalid")],
    )
    assert warehouse.mart.rows(after=hour(3)).isEmpty()
    assert run_merges(5, customers=[customer(9, last_name="Late")]) == [
        (1, 1, "Reed"),
        (2, 9, "Late"),
    ]


def test_incremental_merges_resume_after_backfill(spark, warehouse):
    rng = Random(7)
    rows = [random_sale(rng, keys=300) for _ in range(2000)]
    backfill_rows = {
        SALES.name: [row for row in rows if row["load_time"] <= RUN_TIMES[1]],
        CUSTOMERS.name: [],
    }
    backfill(warehouse, lambda entity: raw(spark, entity, backfill_rows[entity.name]))
    warehouse.raw(SALES).append(
        raw(spark, SALES, [row for row in rows if row["load_time"] > RUN_TIMES[1]])
    )
    for run_time in RUN_TIMES[2:]:
        merge_pending(warehouse, SALES, run_time)
    assert written(warehouse.clean(SALES).rows()) == expected_history(rows)


SALES_ROWS = st.builds(
    sale,
    sale_id=st.sampled_from([1, 2, 3, None]),
    version=st.sampled_from([1, 2, 3, None]),
    run=st.integers(1, 4),
    amount=st.sampled_from([1, 2, -1, -2, None]),
    discount_applied=st.sampled_from([5, 6, 0]),
    region=st.sampled_from(["a", "b", None]),
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(SALES_ROWS, min_size=8, max_size=30))
def test_single_pass_replay_matches_sequential_runs(spark, rows):
    assert written(replay_history(raw(spark, SALES, rows), SALES)) == expected_history(
        rows
    )
