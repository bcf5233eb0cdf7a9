"""Tests for worker-side caching across tasks."""

import weakref

import numpy as np

from martwright.llm.tasks import broadcast_with_worker_cache


def test_releases_broadcast_data_after_building_cached_value(spark):
    get_cached = broadcast_with_worker_cache(
        spark, np.arange(5), lambda data: (int(data.sum()), weakref.ref(data))
    )
    total, data_ref = get_cached()
    assert total == 10 and data_ref() is None and get_cached()[1] is data_ref
