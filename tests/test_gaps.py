"""Gap detection works with limited memory and ignores duplicate or invalid points."""

from datetime import timedelta

import pytest

from tests.builders import utc, write_tables
from tests.bulky import N_ROWS
from tests.compare import assert_same_rows, run_sql
from tests.work import measured
from windrow import settings
from windrow.plans.monitoring import series_gaps
from windrow.plans.monitoring_sql import SERIES_GAPS


def test_skewed_series_does_not_reshuffle_other_series(spark, bulky_dir, configure):
    configure("spark.sql.files.maxPartitionBytes", "64k")
    configure(settings.HOT_KEY_ROWS.key, 500)
    with measured(spark) as stats:
        series_gaps(spark, bulky_dir).collect()
    assert 0 < stats["rows_shuffled"] < 1.7 * N_ROWS


@pytest.mark.parametrize("copies", [2, 8, 200], ids=["ordinary", "hot", "overflowing"])
def test_duplicates_and_nulls_do_not_affect_intervals(
    spark, tmp_path, configure, copies
):
    configure(settings.HOT_KEY_ROWS.key, 20)
    timestamps = [
        utc("2025-03-01") + timedelta(minutes=minute) for minute in (0, 1, 2, 3, 30)
    ]
    ts_in_gap = utc("2025-03-01T00:15")
    points = [
        ("cpu", None, ts, float(i % 3)) for ts in timestamps for i in range(copies)
    ]
    points += [("cpu", {"a": "1"}, ts, 1.0) for ts in timestamps * 2]
    points += [("cpu", {"a": "2"}, ts_in_gap, 1.0)] * 3
    points += [
        ("cpu", None, ts_in_gap, None),
        ("cpu", None, None, 1.0),
        (None, None, ts_in_gap, 1.0),
    ]
    input_dir = write_tables(tmp_path, points=points)
    gaps = series_gaps(spark, input_dir)
    actual = sorted(gaps.select("series_key", "gap_s", "usual_s").collect())
    assert actual == [("", 1620, 60), ("a=1", 1620, 60)]
    assert_same_rows(gaps, run_sql(input_dir, SERIES_GAPS))
