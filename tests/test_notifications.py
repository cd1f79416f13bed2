"""Test alert routing and grouping on synthetic posts against a time-stepped reference model."""

import random
from datetime import timedelta

import pytest

from tests.brute_force.notifications import (
    generate_notifications,
    compute_active_periods,
)
from tests.support import assert_same_rows, at, table, collect_sorted_tuples
from wiresift.operators.group_sessions import find_sessions, split_on_idle_gaps
from wiresift.operators.notifications import (
    Notifications,
    NotificationTiming,
    explode_notified_alerts,
    summarize_notifications,
)
from wiresift.operators.routing import (
    RoutingConfig,
    build_active_periods,
    with_alert_keys,
    route_by_label,
)
from wiresift.plans.alerting import notify_from_posts
from wiresift.streaming.alerts import NotificationStream
from wiresift.streaming.replay import replay_batch

OUTBOX_COLUMNS = (
    *(
        "route",
        "alertname",
        "notify_ts",
        "receiver",
        "reason",
        "firing",
        "added",
        "resolved",
    ),
    *("firing_keys", "resolved_keys"),
)
TIMINGS = [
    NotificationTiming(repeat=timedelta(seconds=100)),
    NotificationTiming(
        wait=timedelta(seconds=45),
        interval=timedelta(seconds=20),
        repeat=timedelta(minutes=1),
    ),
]


def make_post(number, seconds, lasts=None, name="LinkDown", **labels):
    ends_at = None if lasts is None else at(seconds + lasts)
    return dict(
        post_seq=number,
        received_at=at(seconds),
        alertname=name,
        labels=labels,
        ends_at=ends_at,
    )


def generate_random_posts():
    """Generate posts whose timestamps often tie with each other, end times and group ticks."""
    rng = random.Random(13)
    posts = [
        make_post(
            seq,
            seconds=5 * rng.randrange(720) + rng.choice([0, 0, 0, 0.25]),
            lasts=rng.choice([None, -5, 0, 0.5, 5, 10, 25, 40, 70, 900]),
            name=rng.choice(["Hot"] * 6 + [f"Rare{n}" for n in range(12)]),
            instance=rng.choice("abc"),
            severity=rng.choice(["critical", "critical", "Critical", ""]),
        )
        for seq in range(900)
    ]
    return sorted(posts + posts[:30], key=lambda post: post["received_at"])


def expected_outbox(posts, timing):
    return list(
        generate_notifications(
            compute_active_periods(posts), posts[-1]["received_at"], timing
        )
    )


def test_routing_uses_first_matching_route(spark):
    routing = RoutingConfig(
        (("major", "pager"), ("major", "unreached")), default_receiver="inbox"
    )
    special_char_labels = {'a"b': "1", 'c="d': "2"}
    posts = [
        make_post(0, 0, severity="major", **special_char_labels),
        make_post(1, 0, note='x",severity="major'),
        make_post(2, 0),
    ]
    routed_df = route_by_label(
        with_alert_keys(table(spark, "alert_posts", posts)), routing
    )
    assert collect_sorted_tuples(routed_df, "post_seq", "route", "receiver") == [
        (0, "major", "pager"),
        (1, "default", "inbox"),
        (2, "default", "inbox"),
    ]


def test_active_periods_use_latest_post(spark):
    posts = generate_random_posts()
    periods_df = route_by_label(
        build_active_periods(with_alert_keys(table(spark, "alert_posts", posts)))
    )
    actual = collect_sorted_tuples(
        periods_df, "route", "alertname", "alert_key", "active_from", "active_to"
    )
    assert_same_rows(actual, compute_active_periods(posts))


@pytest.mark.parametrize("timing", TIMINGS)
def test_incremental_runs_write_each_notification_once(spark, tmp_path, timing):
    posts = generate_random_posts()
    for received_posts in (posts[:400], posts):
        posts_df = table(spark, "alert_posts", received_posts)
        outbox = notify_from_posts(posts_df, f"{tmp_path}/outbox", timing=timing)
    assert_same_rows(
        collect_sorted_tuples(outbox.read(), *OUTBOX_COLUMNS),
        expected_outbox(posts, timing),
    )


@pytest.mark.parametrize("timing", TIMINGS)
def test_stream_output_is_independent_of_batch_boundaries(spark, tmp_path, timing):
    posts = [
        *generate_random_posts(),
        make_post(9998, 8900, name="Last"),
        make_post(9999, 9000, name="Last"),
    ]
    for start, end in [(0, 300), (300, 304), (304, None)]:
        job = NotificationStream(spark, str(tmp_path), timing=timing)
        replay_batch(
            table(spark, "alert_posts", posts[start:end]),
            f"{tmp_path}/inbox",
            job.writer,
        )
    assert_same_rows(
        collect_sorted_tuples(job.outbox.read(), *OUTBOX_COLUMNS),
        expected_outbox(posts, timing),
    )
    for state in (job.open_groups, job.current_posts):
        assert set(collect_sorted_tuples(job.held(state), "alertname")) == {("Last",)}


def test_alert_storm_is_paginated(spark, nothing_fits_a_broadcast):
    posts_df = table(
        spark, "alert_posts", [make_post(n, 0, instance=f"d{n}") for n in range(500)]
    )
    periods_df = route_by_label(build_active_periods(with_alert_keys(posts_df)))
    pages_df = Notifications(periods_df, until=at(60)).pages(keys_per_page=50)
    assert collect_sorted_tuples(
        summarize_notifications(pages_df), "notify_ts", "reason", "firing"
    ) == [(at(10), "first", 500)]
    assert (
        max(len(keys) for (keys,) in collect_sorted_tuples(pages_df, "firing_keys"))
        < 100
    )
    expected = sorted((f'instance="d{n}"',) for n in range(500))
    assert (
        collect_sorted_tuples(explode_notified_alerts(pages_df), "alert_key")
        == expected
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_alerts_are_grouped_by_configured_labels(spark, tmp_path, streamed):
    posts = [
        make_post(0, 0, name="Fan", instance="a"),
        make_post(1, 3, name="Heat", instance="a"),
        make_post(2, 5, name="Fan", instance="b"),
        make_post(3, 60, name="Fan", instance="b"),
    ]
    routing = RoutingConfig(by=("instance",))
    if streamed:
        job = NotificationStream(spark, str(tmp_path), routing)
        job.replay(table(spark, "alert_posts", posts), deliveries=2)
        outbox = job.outbox
    else:
        outbox = notify_from_posts(
            table(spark, "alert_posts", posts), f"{tmp_path}/out", routing
        )
    assert collect_sorted_tuples(
        outbox.read(), "group_key", "notify_ts", "firing_keys"
    ) == [
        ('instance="a"', at(10), ['Fan{instance="a"}', 'Heat{instance="a"}']),
        ('instance="b"', at(15), ['Fan{instance="b"}']),
    ]


def test_skewed_group_is_preaggregated_before_sessionization(spark):
    start_expr = "id * 1000 + id div 500000 * 60000000"
    starts_df = spark.range(2_000_000).selectExpr(
        "'Hot' AS name", f"{start_expr} AS start"
    )
    spans_df = starts_df.selectExpr("*", "start + 1 AS stop")
    buckets_df = split_on_idle_gaps(spans_df, ["name"], gap=30_000_000)
    assert collect_sorted_tuples(buckets_df.groupBy("piece").count()) == [
        (segment, 50) for segment in range(4)
    ]
    sessions_df = find_sessions(
        spans_df, ["name"], wait=10_000_000, interval=30_000_000
    )
    assert collect_sorted_tuples(sessions_df, "opened_at") == [
        (segment * 560_000_000,) for segment in range(4)
    ]
