"""Test incremental report history against validity periods recomputed from all publications."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pytest

from gridorders.incremental.history import ReportHistory
from gridorders.plans.reports import MAIN_REPORT_SCHEMA
from gridorders.sources.schemas import to_ddl
from gridorders.storage import SharedPath
from tests.builders import ARROW_TYPES, collect_multiset

COMPARED_COLUMNS = ("order_no", "description", "net_impact")
# The second timestamp falls in a daylight saving gap in the session time zone.
TIMES = [datetime(2025, 3, 8, 2, 30) + timedelta(days=day) for day in range(4)]


def make_publication(spark, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in MAIN_REPORT_SCHEMA.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(COMPARED_COLUMNS, row)) for row in rows], schema
    )
    return spark.createDataFrame(table, to_ddl(MAIN_REPORT_SCHEMA))


def reference_validity_periods(snapshots):
    times = sorted(snapshots)
    next_time = dict(zip(times, [*times[1:], None]))
    for row in set().union(*snapshots.values()):
        for is_present, (*period_times,) in groupby(
            times, key=lambda time: row in snapshots[time]
        ):
            if is_present:
                yield *row, period_times[0], next_time[period_times[-1]]


def periods(history):
    return collect_multiset(history.read(), *COMPARED_COLUMNS, "valid_from", "valid_to")


@pytest.mark.parametrize("order", [(0, 3, 1, 3, 2), (2, 1, 0, 3, 1)])
def test_validity_periods_match_reference_regardless_of_load_order(
    spark, tmp_path, order
):
    history = ReportHistory(spark, str(tmp_path))
    snapshots = {}
    for index in order:
        snapshots[TIMES[index]] = [
            (n % 3, f"row {n}", None) for n in range(16) if n >> index & 1
        ]
        history.add(make_publication(spark, snapshots[TIMES[index]] * 2), TIMES[index])
        assert periods(history) == Counter(reference_validity_periods(snapshots))
    assert history.times() == TIMES and history.restore(datetime(2025, 1, 1)).isEmpty()
    for as_of, version in (
        (TIMES[1], 1),
        (TIMES[3] - timedelta(seconds=1), 2),
        (datetime.max, 3),
    ):
        assert collect_multiset(history.restore(as_of), *COMPARED_COLUMNS) == Counter(
            snapshots[TIMES[version]]
        )


def test_corrected_publication_replaces_original(spark, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    snapshots = {}
    rng = random.Random(3)
    for index in 0, 1, 2, 1, 2:
        snapshots[TIMES[index]] = [(n, None, 1.0) for n in rng.sample(range(80), 50)]
        history.add(make_publication(spark, snapshots[TIMES[index]]), TIMES[index])
    assert periods(history) == Counter(reference_validity_periods(snapshots))


def test_writes_only_changed_rows_and_records_every_publication_time(spark, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    initial = [
        (1, "a", 0.3),
        (1, "A", 0.0),
        (1, "a ", None),
        (None, None, 1.0),
        (None, "", 1.0),
    ]
    with_float_noise = [(1, "a", 0.1 + 0.2), (1, "A", -1e-9), *initial[2:]]
    for time, rows in zip(TIMES, [initial, with_float_noise, []]):
        history.add(make_publication(spark, rows), time)
    assert history.times() == TIMES[:3] and history.restore(TIMES[2]).isEmpty()
    assert periods(history) == Counter((*row, TIMES[0], TIMES[2]) for row in initial)
    assert spark.read.parquet(f"{tmp_path}/versions-1-to-1-*").isEmpty()


def test_interrupt_before_commit_leaves_history_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupt(path):
        raise KeyboardInterrupt

    history = ReportHistory(spark, str(tmp_path))
    history.add(make_publication(spark, [(1, "a", 1.0)]), TIMES[0])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "create_empty_file", raise_interrupt)
        history.add(make_publication(spark, []), TIMES[1])
    assert history.times() == TIMES[:1] and periods(history) == {
        (1, "a", 1.0, TIMES[0], None): 1
    }
    history.add(make_publication(spark, []), TIMES[1])
    assert periods(history) == {(1, "a", 1.0, *TIMES[:2]): 1}
