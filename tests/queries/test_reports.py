"""Test four reports against hand-computed expected rows."""

from streamguard.plans.attention.queries import product_push_audit
from streamguard.plans.denylist.queries import ban_impact_report
from streamguard.plans.feeds.queries import feed_delay_profile
from streamguard.plans.words.queries import word_trends
from tests.support import (
    make_access_row,
    append_rows,
    assert_rows_equal,
    at,
    make_access_burst,
    make_topic_rows,
    make_record,
)


def test_ban_start_is_inclusive_and_blocks_other_users_with_same_name(spark, tmp_path):
    offender_rows = [
        *make_access_burst("1 bob", 0),
        make_access_row("1 bob", 59.999),
        make_access_row("1 bob", 60),
    ]
    same_name_rows = [
        make_access_row("2 bob", 10),
        make_access_row("2 bob", 70),
        make_access_row("2 bob", 80),
        make_access_row("3 bob", 10),
    ]
    archive = append_rows(
        tmp_path,
        access_lines=offender_rows + same_name_rows + make_access_burst("4 ann", 0),
        denylist_entries=[(4, "ann")],
    )
    assert_rows_equal(ban_impact_report(spark, archive), [("bob", at(60), 13, 3, 1, 2)])


def test_delay_equal_to_threshold_is_not_counted_as_late(spark, tmp_path):
    lines = [
        make_access_row("1 ann", 0, arrival_time) for arrival_time in (-1, 0, 5, 30.001)
    ] + [make_access_row("invalid", 0, 9000)]
    late_counts = {0: 2, 5: 1, 30: 1, 60: 0, 300: 0, 900: 0, 3600: 0, 86400: 0}
    expected = [
        ("access_lines", threshold, count, count / 4)
        for threshold, count in late_counts.items()
    ]
    assert_rows_equal(
        feed_delay_profile(spark, append_rows(tmp_path, access_lines=lines)), expected
    )


def test_push_audit_requires_ten_records_and_majority_share(spark, tmp_path):
    record_counts = {
        ("half", "bob"): 10,
        ("half", None): 10,
        ("most", "ann"): 10,
        ("most", "bob"): 6,
        ("few", "bob"): 9,
    }
    record_counts |= {("anonymous", None): 30, ("all", "bob"): 10}
    records = [
        make_record(product, 2, 299, sender=name)
        for (product, name), count in record_counts.items()
        for _ in range(count)
    ]
    archive = append_rows(
        tmp_path,
        behavior_messages=make_topic_rows(records),
        denylist_entries=[(1, "ann")],
    )
    expected = [
        (at(0), "most", "ann", 10, 20.0, 0.625, True),
        (at(0), "all", "bob", 10, 20.0, 1.0, False),
    ]
    assert_rows_equal(product_push_audit(spark, archive), expected)


def test_word_trends_breaks_lift_ties_by_count_then_word(spark, tmp_path):
    lines = (
        [make_access_row("b,a,c,c,usual", 0)] * 10
        + [make_access_row("usual," * 15 + "rare", 300)] * 9
        + [make_access_row("usual," * 6, 300)]
    )
    assert_rows_equal(
        word_trends(spark, append_rows(tmp_path, word_lines=lines)),
        [
            (at(0), 1, "c", 20, 4.0),
            (at(0), 2, "a", 10, 4.0),
            (at(0), 3, "b", 10, 4.0),
            (at(0), 4, "usual", 10, 10 / 151 * 4),
            (at(300), 1, "usual", 141, 141 / 151 / 0.75),
        ],
    )
