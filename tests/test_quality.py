from datetime import timedelta

from carebill import from_rows
from carebill.quality.constraints import check_unique
from carebill.quality.feeds import feed_health
from tests.practice import NOW
from tests.support import to_multiset, listed, replace_tables


def test_detects_duplicate_ids_at_any_bitmask_position(db):
    duplicate_ids = [-(2**63), -1, 0, 63, 2**63 - 1]
    ids = [*range(1, 63), *range(64, 200), *duplicate_ids, *duplicate_ids, 63]
    violations_df = check_unique(
        replace_tables(db, coverages=[(n, 1, 1, None, None) for n in ids])
    )
    assert to_multiset(violations_df) == to_multiset(
        [("coverages", "primary_key", str(n)) for n in duplicate_ids]
    )


def test_detects_single_duplicate_at_last_bitmask_position(db):
    violations_df = check_unique(
        replace_tables(db, coverages=[(63, 1, 1, None, None)] * 2)
    )
    assert listed(violations_df) == [("coverages", "primary_key", "63")]


def test_lateness_is_measured_against_max_event_time_of_earlier_rows(spark):
    hour_offsets = {1: 0, 2: -1, 3: 5, 4: None, 5: 2}
    rows = [
        (n, None if h is None else NOW + timedelta(hours=h))
        for n, h in hour_offsets.items()
    ]
    feed_df = from_rows(
        spark, "billing_requests", rows + rows[:1], ["request_id", "requested_at"]
    )
    assert to_multiset(
        feed_health({"billing_requests": feed_df}).drop("feed")
    ) == to_multiset([(NOW.date(), 4, 1, 1, 3 * 3600), (None, 1, 0, 0, None)])
