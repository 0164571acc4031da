"""Tests for the more complex reports, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from backhaul.operators.ranking import latest
from backhaul.plans.arrivals.pairing import pair_files_at_arrival, get_latest_files
from backhaul.plans.history.versions import order_versions
from backhaul.plans.quality.date_repair import recover_dates
from backhaul.plans.quality.join_audit import (
    compute_join_counts,
    count_pairing_losses,
    repeated_ids,
    find_unmatched_returns,
)
from backhaul.plans.quality.profiles import (
    profile_columns,
    compute_arrival_lag,
    find_misdated_returns,
)
from backhaul.plans.returns.customers import (
    build_order_histories,
    find_reorders,
    compute_return_lift,
)
from backhaul.plans.returns.products import (
    flag_spikes,
    rank_monthly_top_products,
    compute_return_delays,
    compute_return_rates,
    count_weekly_returns,
)
from backhaul.plans.returns.trends import (
    compute_cohort_curves,
    compute_daily_activity,
    build_reason_cube,
)
from backhaul.plans.runs.freshness import find_stale_publishes, compute_publish_latency
from backhaul.plans.runs.health import (
    compute_daily_peak_concurrency,
    count_failures_by_cause,
    find_incidents,
    compute_run_health,
    compute_step_timings,
)
from backhaul.plans.runs.status_board import build_status_board
from tests.helpers import to_multiset


def at(minutes: float) -> datetime:
    return datetime(2024, 5, 1) + timedelta(minutes=minutes)


@pytest.fixture
def feeds(table):
    """Return a factory that builds single-file order and return feeds from CSV field values."""

    def build_feeds(orders, returns):
        return [
            table(
                name,
                [(1, line_no, at(0), *fields) for line_no, fields in enumerate(rows)],
            )
            for name, rows in (("order_feed", orders), ("return_feed", returns))
        ]

    return build_feeds


@pytest.fixture
def polls(table):
    """Return a factory that builds one job's polls from (run number, state, minute, error) rows."""
    return lambda *rows: table(
        "run_polls",
        [
            (poll_id, run, "job", f"run-{run}", None, state, at(minute), error)
            for poll_id, (run, state, minute, error) in enumerate(rows)
        ],
    )


def test_order_versions_ignore_resends_and_track_reverts(table):
    updates = [(0, "Ann"), (1, "Ann"), (2, "overruled"), (2, None), (3, ""), (4, "Ann")]
    rows = [
        (i, 1, at(minute), "A", name, "P", None)
        for i, (minute, name) in enumerate(updates)
    ]
    versions = order_versions(table("order_feed", rows))
    assert to_multiset(
        versions, "version_no", "customer_id", "valid_from", "valid_to"
    ) == to_multiset(
        [(1, "Ann", at(0), at(2)), (2, None, at(2), at(4)), (3, "Ann", at(4), None)]
    )


def test_join_counts_include_fanout_and_never_match_blank_keys(feeds):
    orders = [(order_id, "C", "P", None) for order_id in ("A", "A", "B", "", None)]
    returns = [(order_id, None, None) for order_id in ("A", "A", "A", "b", "")]
    assert compute_join_counts(*feeds(orders, returns)).collect() == [
        (5, 5, 9, 6, 2, 1, 2, 1, 1, 3)
    ]


def test_order_history_counts_returns_only_after_return_date(feeds):
    order_days = {"A": 1, "B": 5, "C": 5, "D": 6}
    orders = [
        (order_id, "GUEST", "P", f"2024-03-0{day}")
        for order_id, day in order_days.items()
    ]
    returns = [
        ("A", None, "2024-03-05"),
        ("A", None, "2024-03-05"),
        ("D", None, "2024-01-01"),
    ]
    history = build_order_histories(*feeds(orders, returns)).drop(
        "customer_id", "order_date"
    )
    assert to_multiset(history) == to_multiset(
        [("A", 0, 0, None), ("B", 1, 0, 4), ("C", 1, 0, 4), ("D", 3, 1, 1)]
    )


def test_reorder_requires_different_order_one_to_thirty_days_after_return(feeds):
    orders = [
        ("misdated", "Ann", "P", "2024-03-02"),
        ("same day", "Ann", "P", "2024-03-01"),
        ("day 30 b", "Ann", "P", "2024-03-31"),
        ("day 30 a", "Ann", "P", "2024-03-31"),
        ("lost sale", "Bo", "P", "2024-02-01"),
        ("day 31", "Bo", "P", "2024-04-01"),
    ]
    returns = [("misdated", None, "2024-03-01"), ("lost sale", None, "2024-03-01")]
    actual = to_multiset(
        find_reorders(*feeds(orders, returns)),
        "order_id",
        "next_order_id",
        "days_to_reorder",
    )
    assert actual == to_multiset(
        [("misdated", "day 30 a", 30), ("lost sale", None, None)]
    )


def test_spike_requires_at_least_five_returns_and_over_three_times_baseline(feeds):
    daily_counts = {"2024-01-07": 16, "2024-02-26": 6, "2024-03-04": 4, "2024-03-11": 5}
    returns = [
        (f"{day}/{i}", None, day)
        for day, count in daily_counts.items()
        for i in range(count)
    ]
    orders = [(order_id, "C", "P", None) for order_id, _, _ in returns]
    weekly_returns = flag_spikes(
        count_weekly_returns(*feeds(orders, returns * 2))
    ).drop("product_id")
    assert sorted(weekly_returns.collect()) == [
        (date(2024, 1, 1), 16, 0.0, True),
        (date(2024, 2, 26), 6, 2.0, False),
        (date(2024, 3, 4), 4, 0.75, False),
        (date(2024, 3, 11), 5, 1.25, True),
    ]


def test_ambiguous_dates_use_format_inferred_per_file(table):
    dates_by_file = [
        {"04/03/2024": date(2024, 3, 4), "13.03.2024": date(2024, 3, 13)},
        {"03/04/2024": date(2024, 3, 4), "3/13/2024": date(2024, 3, 13)},
        {"04/12/2024": date(2024, 4, 12)},
        {" 2024-3-4 10:15:00": date(2024, 3, 4), "20240304": date(2024, 3, 4)},
        {"13/03/2024": date(2024, 3, 13), "03/12/2024": date(2024, 12, 3)}
        | {"14/03/2024": date(2024, 3, 14), "03/15/2024": date(2024, 3, 15)},
        {"2024-02-30": None, "soon": None},
    ]
    cases = [
        (file_id, text, day)
        for file_id, dates in enumerate(dates_by_file)
        for text, day in dates.items()
    ]
    rows = [
        (file_id, line_no, at(0), "A", "C", "P", text)
        for line_no, (file_id, text, _) in enumerate(cases)
    ]
    recovered = recover_dates(table("order_feed", rows), table("return_feed", []))
    assert to_multiset(
        recovered, "file_id", "date_text", "recovered_date"
    ) == to_multiset(cases)


def test_latest_file_breaks_ties_by_greatest_name_and_ignores_invalid_files(table):
    listing = [
        (1, 7, "orders", "in", "orders_b.csv", at(0), 9),
        (2, 8, "orders", "in", "orders_a.csv", at(0), 9),
        (3, 7, "orders", "in", "Orders_c.csv", at(1), 9),
        (4, 7, "orders", "in", "orders_d.csv", at(1), 0),
        (5, 7, "returns", "in", "returns_a.csv", at(1.01), 9),
    ]
    files = table("feed_files", listing)
    latest_files = to_multiset(
        get_latest_files(files), "file_id", "n_files", "newest_overall"
    )
    assert latest_files == to_multiset([(1, 2, False), (5, 1, True)])
    assert to_multiset(
        pair_files_at_arrival(files).drop("feed", "modified_at")
    ) == to_multiset([(1, None, None, False), (2, None, None, False), (5, 1, 60, True)])
    assert to_multiset(latest(files, ["modified_at"]), "file_id") == to_multiset([(5,)])
    assert latest(files.limit(0), ["modified_at"]).isEmpty()


def test_incidents_ignore_in_progress_runs(polls):
    states = "FAILED SUCCEEDED FAILED RUNNING STOPPED SUCCEEDED FAILED FAILED".split()
    incidents = find_incidents(
        polls(*[(run, state, run, None) for run, state in enumerate(states)])
    )
    assert to_multiset(incidents.drop("job_name")) == to_multiset(
        [("run-2", at(2), at(4), 2, at(5)), ("run-6", at(6), at(7), 2, None)]
    )


def test_failure_grouping_ignores_ids_and_stack_frames(polls):
    run_polls = polls(
        (1, "FAILED", 1, "task 17 lost on host9a\n  at step 1\n\tat step 2"),
        (2, "FAILED", 2, "task 4 lost on  host2"),
        (3, "STOPPED", 3, None),
        (4, "FAILED", 4, "retried"),
        (4, "SUCCEEDED", 5, None),
    )
    assert to_multiset(
        count_failures_by_cause(run_polls), "cause", "n_runs", "last_run_id"
    ) == to_multiset(
        [("task # lost on #", 2, "run-2"), ("(no error text)", 1, "run-3")]
    )


def test_peak_concurrency_counts_runs_through_first_terminal_poll(polls):
    intervals = [(0, 10), (5, 12), (10, 11), (13, 14)]
    start_polls = [
        (run, "RUNNING", start, None) for run, (start, _) in enumerate(intervals)
    ]
    end_polls = [(run, "FAILED", end, None) for run, (_, end) in enumerate(intervals)]
    peaks = compute_daily_peak_concurrency(
        polls(*start_polls, *end_polls, (0, "FAILED", 60, None))
    )
    assert peaks.collect() == [("job", date(2024, 5, 1), 4, 2, 3, at(10))]


def test_slow_run_on_older_file_publishes_stale_snapshot(table, polls):
    arrivals = [("orders", 0), ("orders", 5), ("returns", 0)]
    files = [
        (i, None, feed, "in", f"{feed}_{i}", at(minute), 9)
        for i, (feed, minute) in enumerate(arrivals)
    ]
    requests = [
        (i, at(5), "in", "in", f"orders_{i}", "returns_2", None, None) for i in (0, 1)
    ]
    stale_publishes = find_stale_publishes(
        table("run_requests", requests),
        polls((1, "SUCCEEDED", 8, None), (0, "SUCCEEDED", 9, None)),
        table("feed_files", files),
        table(
            "order_feed",
            [(file_id, 1, at(0), "A", "C", "P", None) for file_id in (0, 1)],
        ),
    )
    assert stale_publishes.collect() == [(0, "orders", 0, at(9), 1, 1, 300.0, None)]


@pytest.fixture
def replayed_runs(table, polls):
    """Return requests, polls and files for four runs; the middle two replay an older orders file."""
    arrivals = [("orders", 0), ("orders", 5), ("returns", 0), ("returns", 700)]
    files = [
        (i, None, feed, "in", f"{feed}_{i}", at(minute), 9)
        for i, (feed, minute) in enumerate(arrivals)
    ]
    file_id_by_run = {10: 1, 20: 0, 30: 0, 600: 1}
    requests = [
        (run, at(5), "in", "in", f"orders_{file_id}", "returns_2", None, None)
        for run, file_id in file_id_by_run.items()
    ]
    run_polls = polls(
        *[(minute, "SUCCEEDED", minute, None) for minute in file_id_by_run]
    )
    return table("run_requests", requests), run_polls, table("feed_files", files)


def test_snapshot_stays_stale_until_newer_file_is_republished(table, replayed_runs):
    order_feed = table(
        "order_feed", [(file_id, 1, at(0), "A", "C", "P", None) for file_id in (0, 1)]
    )
    stale_publishes = find_stale_publishes(*replayed_runs, order_feed)
    assert to_multiset(stale_publishes, "request_id", "stale_until") == to_multiset(
        [(20, at(600))]
    )


def test_publish_latency_ends_at_first_successful_run_for_each_file(replayed_runs):
    assert to_multiset(
        compute_publish_latency(*replayed_runs),
        "file_id",
        "n_requests",
        "delay_seconds",
    ) == to_multiset([(0, 2, 1200.0), (1, 2, 300.0), (2, 4, 600.0), (3, 0, None)])


@pytest.fixture
def small_shop(feeds):
    """Build feeds for three orders: A is duplicated and returned twice, and B is returned once."""
    orders = [("A", "Ann", "Hat", "2024-01-01")] * 2
    orders += [("B", "Bo", "Hat", "2024-01-07"), ("C", "Bo", "Cap", "2024-01-08")]
    returns = [
        ("A", "Torn", "2024-01-08"),
        ("A", " TORN", "2024-02-01"),
        ("B", "Late", "2024-01-15"),
    ]
    return feeds(
        orders,
        [*returns, ("0c ", "Late", None), ("Z", "Late", None), ("", "Late", None)],
    )


def test_reason_cube_counts_joined_rows_and_distinct_orders(small_shop):
    cube = {
        tuple(row[1:4]): tuple(row[4:])
        for row in build_reason_cube(*small_shop).collect()
    }
    assert cube[None, None, None] == cube["Hat", None, None] == (5, 2)
    assert cube[None, None, "torn"] == (4, 1)
    assert cube["Hat", "2024-01", None] == (3, 2)
    assert len(cube) == 16


def test_return_rates_and_monthly_rankings_deduplicate_orders(small_shop):
    assert to_multiset(compute_return_rates(*small_shop)) == to_multiset(
        [("Hat", 2, 2, 2, 1.0), ("Cap", 1, 0, 1, 0.0)]
    )
    assert to_multiset(rank_monthly_top_products(*small_shop)) == to_multiset(
        [("2024-01", 1, "Hat", 2, "Late"), ("2024-02", 1, "Hat", 1, " TORN")]
    )


def test_cohort_curves_count_returns_within_inclusive_horizon(small_shop):
    curves = compute_cohort_curves(*small_shop).filter("within_days <= 14")
    assert to_multiset(
        curves, "order_week", "within_days", "n_orders", "return_rate"
    ) == to_multiset(
        [
            (date(2024, 1, 1), 7, 2, 0.5),
            (date(2024, 1, 1), 14, 2, 1.0),
            (date(2024, 1, 8), 7, 1, 0.0),
            (date(2024, 1, 8), 14, 1, 0.0),
        ]
    )


def test_unmatched_returns_are_classified_by_cause(small_shop):
    assert to_multiset(
        find_unmatched_returns(*small_shop), "order_id", "cause", "suggested_order_id"
    ) == to_multiset(
        [("0c ", "misspelt", "C"), ("Z", "unknown_order", None), (None, "no_id", None)]
    )


def test_run_health_durations_exclude_in_progress_runs(polls):
    start_polls = [(run, "RUNNING", 0, None) for run in range(4)]
    end_polls = [
        (0, "SUCCEEDED", 1, None),
        (1, "FAILED", 2, None),
        (2, "SUCCEEDED", 9, None),
    ]
    health = compute_run_health(polls(*start_polls, *end_polls)).collect()
    assert health == [("job", date(2024, 5, 1), 4, 2, 1, 1, 120.0, 540.0)]


def test_status_board_flags_stuck_and_unreported_executions(table, polls):
    step_names = {
        1: ["start", "wait_job"],
        2: ["start"],
        3: ["start", "notify_success"],
        4: ["start"],
    }
    steps = [
        (run, i, name, at(i), None)
        for run in step_names
        for i, name in enumerate(step_names[run])
    ]
    states = [(1, "STOPPED", 1), (1, None, 2), (2, "FAILED", 1), (3, "FAILED", 1)]
    board = build_status_board(
        table("run_requests", [(0, at(0), *[None] * 6)]),
        table("workflow_steps", steps * 2),
        polls(*[(*state, None) for state in states]),
    )
    assert sorted(
        to_multiset(board, "request_id", "status", "job_waits", "elapsed_seconds")
    ) == [
        (0, "not_started", 0, None),
        (1, "stuck", 1, 60.0),
        (2, "unreported", 0, 0.0),
        (3, "succeeded", 0, 60.0),
        (4, "running", 0, 0.0),
    ]


def test_return_lift_compares_customer_with_all_buyers_of_same_products(feeds):
    purchases = {"A": ("Ann", "P"), "B": ("Bo", "P"), "C": ("Bo", "P"), "D": ("", "P")}
    orders = [
        (order_id, *fields, None)
        for order_id, fields in (purchases | {"E": ("Cy", "Q")}).items()
    ]
    lifts = compute_return_lift(
        *feeds(orders, [(order_id, None, None) for order_id in "AAD"])
    )
    assert to_multiset(
        lifts, "customer_id", "n_returned", "expected_returns", "return_lift"
    ) == to_multiset([("Ann", 1, 0.5, 2), ("Bo", 0, 1, 0), ("Cy", 0, 0, None)])


def test_return_delay_uses_first_return_on_or_after_order_date(feeds):
    orders = [(order_id, "C", "P", "2024-03-10") for order_id in "ABCDE"]
    return_days = [
        ("A", 9),
        ("A", 10),
        ("B", 12),
        ("B", 30),
        ("C", 14),
        ("D", 20),
        ("E", 1),
    ]
    returns = [(order_id, None, f"2024-03-{day:02}") for order_id, day in return_days]
    assert compute_return_delays(*feeds(orders, returns)).collect() == [
        ("P", 4, 4, 2, 10, 10)
    ]


def test_column_profile_distinguishes_null_empty_and_whitespace(feeds):
    orders = [
        ("A", name, None, None)
        for name in (None, "", "", " ", "Bo", "Bo", "Ann", "Ann")
    ]
    profiles = {
        row[:2]: row[2:] for row in profile_columns(*feeds(orders, [])).collect()
    }
    assert len(profiles) == 7
    assert profiles["orders", "customer_id"] == (8, 1, 2, 3, 1, 3, "Ann", 2)
    assert profiles["orders", "product_id"] == (8, 8, 0, 0, None, None, None, 0)
    assert profiles["returns", "order_id"] == (0, 0, 0, 0, None, None, None, 0)


def test_arrival_lag_deduplicates_events_and_counts_over_seven_days_as_late(feeds):
    order_days = [("A", 30), ("B", 24), ("C", 23), ("C", 23), ("D", 31)]
    orders = [(order_id, "C", "P", f"2024-04-{day}") for order_id, day in order_days]
    assert compute_arrival_lag(*feeds(orders, [])).collect() == [
        ("orders", "2024-04", 3, 1, 7, 8, 8)
    ]


def test_return_on_order_date_or_arrival_date_is_not_misdated(feeds):
    return_days = [
        ("A", "04-09"),
        ("A", "04-10"),
        ("A", "05-01"),
        ("A", "05-02"),
        ("Z", "05-02"),
    ]
    returns = [(order_id, None, f"2024-{day}") for order_id, day in return_days]
    misdated_returns = find_misdated_returns(
        *feeds([("A", "C", "P", "2024-04-10")], returns)
    )
    assert to_multiset(
        misdated_returns, "line_no", "before_order", "after_landing"
    ) == to_multiset([(0, True, False), (3, False, True), (4, False, True)])


def test_rolling_totals_span_seven_calendar_days_across_date_gaps(feeds):
    order_days = [("A", 1), ("A", 1), ("B", 1), ("C", 8)]
    orders = [(order_id, "C", "P", f"2024-03-0{day}") for order_id, day in order_days]
    activity = compute_daily_activity(*feeds(orders, [("A", None, "2024-03-07")]))
    assert {row.activity_date.day: row[1:] for row in activity.collect()} == {
        1: (2, 0, 2, 0),
        7: (0, 1, 2, 1),
        8: (1, 0, 1, 1),
    }


def test_pairing_losses_count_same_batch_cross_batch_and_unmatched_returns(table):
    listing = [
        (1, 10, "orders"),
        (2, 10, "returns"),
        (3, None, "orders"),
        (4, None, "returns"),
    ]
    files = [(*file, "bucket", f"{file[0]}.csv", at(0), 1) for file in listing]
    orders = [(1, 1, at(0), "A", "C", "P", None), (3, 1, at(0), "B", "C", "P", None)]
    return_keys = [(2, "A"), (2, "A"), (2, "B"), (2, "Z"), (2, ""), (4, "A")]
    returns = [
        (file_id, i, at(0), order_id, None, None)
        for i, (file_id, order_id) in enumerate(return_keys)
    ]
    losses = count_pairing_losses(
        table("feed_files", files),
        table("order_feed", orders),
        table("return_feed", returns),
    )
    assert losses.collect() == [(10, 5, 2, 1, 2)]


def test_duplicate_orders_treat_null_and_empty_as_same_variant(feeds):
    order_customers = [
        ("A", None),
        ("A", ""),
        ("A", "Ann"),
        ("B", "Bo"),
        ("", "Cy"),
        ("", "Cy"),
    ]
    orders = [(*fields, "P", None) for fields in order_customers]
    duplicates = repeated_ids(*feeds(orders, [("A", None, None)] * 2))
    assert duplicates.collect() == [("A", 3, 1, 2, 2, 6)]


def test_step_duration_is_measured_only_between_consecutive_steps(table):
    step_events = [
        (1, 1, "start", 0),
        (1, 2, "poll", 1),
        (1, 2, "poll", 1),
        (1, 4, "poll", 9),
    ]
    step_events += [(2, 1, "start", 0), (2, 2, "poll", 3)]
    steps = [
        (*step, at(minute), "lost" if minute == 9 else None)
        for *step, minute in step_events
    ]
    assert to_multiset(
        compute_step_timings(table("workflow_steps", steps))
    ) == to_multiset(
        [("start", "poll", 2, 2, 0, 120, 180), ("poll", "(none)", 3, 2, 1, None, None)]
    )
