"""Reference implementation of alert periods and notifications, simulated step by step."""

from collections import defaultdict
from datetime import timedelta

from tests.brute_force.labels import format_label_key

RECEIVERS = {
    "pending_ai": "analysis",
    "ai_processed": "history",
    "critical": "orchestration",
    "auto_remediate": "automation",
}


def get_route(severity):
    return severity if severity in RECEIVERS else "default"


def compute_active_periods(posts):
    """Yield ``(route, alertname, alert_key, active_from, active_to)`` for each active period."""
    posts_by_alert = defaultdict(list)
    for post in posts:
        route = get_route((post["labels"] or {}).get("severity"))
        end = post["ends_at"] or post["received_at"] + timedelta(minutes=5)
        alert = route, post["alertname"], format_label_key(post["labels"])
        posts_by_alert[alert].append((post["received_at"], post["post_seq"], end))
    for alert, history in posts_by_alert.items():
        active_from = None
        for boundary_ts in sorted(
            {ts for received_at, _, end in history for ts in (received_at, end)}
        ):
            latest_post = max(
                (post for post in history if post[0] <= boundary_ts), default=None
            )
            if latest_post and boundary_ts < latest_post[2]:
                active_from = active_from or boundary_ts
            elif active_from:
                yield *alert, active_from, boundary_ts
                active_from = None


def generate_notifications(periods, until, timing):
    """Yield notification rows with the sorted firing and resolved alert keys appended."""
    groups = defaultdict(list)
    for route, alertname, key, start, stop in periods:
        groups[route, alertname].append((key, start, stop or until))
    for (route, alertname), group_periods in groups.items():
        receiver = RECEIVERS.get(route, "analysis")
        flush_ts = None
        for active_from in sorted({start for _, start, _ in group_periods}):
            if flush_ts and active_from <= flush_ts:
                continue
            flush_ts, prev_firing, last_sent = active_from + timing.wait, set(), None
            while flush_ts < until:
                firing = {
                    key
                    for key, start, stop in group_periods
                    if start <= flush_ts < stop
                }
                if firing != prev_firing or (
                    firing and flush_ts - last_sent >= timing.repeat
                ):
                    reason = (
                        "repeat"
                        if firing == prev_firing
                        else "change" if last_sent else "first"
                    )
                    counts = (
                        len(firing),
                        len(firing - prev_firing),
                        len(prev_firing - firing),
                    )
                    keys = sorted(firing), sorted(prev_firing - firing)
                    yield route, alertname, flush_ts, receiver, reason, *counts, *keys
                    last_sent = flush_ts
                if not firing:
                    break
                flush_ts, prev_firing = flush_ts + timing.interval, firing
