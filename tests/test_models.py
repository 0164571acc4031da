"""Model tests using held-out data, injected patterns and edge cases. All notes are synthetic."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.plans.models.forecast import forecast_product_returns, forecast_weeks
from backhaul.plans.models.note_topics import (
    assign_topics,
    return_note_topics,
    fit_topics,
)
from backhaul.plans.models.recommendations import recommend_kept_products
from backhaul.plans.models.return_risk import (
    fit_scorecard,
    predict_order_return,
    score_orders,
    get_scorecard_store,
)
from backhaul.plans.models.segments import cluster_customers, segment_customers
from backhaul.plans.models.unusual_files import (
    flag_unusual_uploads,
    compute_file_metrics,
    score_files,
)
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from tests.helpers import query_duckdb, to_multiset
from tests.tables import make_edge_case_tables, append_input_tables

BASE_TIMESTAMP = datetime(2024, 6, 1)
ORDER_SCHEMA = (
    "order_id string, product_id string, customer_id string, returned boolean"
)


def test_return_risk_ranks_holdout_orders_and_is_calibrated(spark, sample_dir, out):
    scores = dict(
        predict_order_return(spark, sample_dir, out).drop("order_date").collect()
    )
    holdout_sql = "SELECT order_id, returned FROM current_orders WHERE order_date >= DATE '2024-09-01'"
    labels = dict(query_duckdb(sample_dir, holdout_sql))
    assert scores.keys() == labels.keys()

    scored_pdf = pd.DataFrame({"p": scores, "returned": labels})
    n_returned = scored_pdf.returned.sum()
    n_kept = (~scored_pdf.returned).sum()
    roc_auc = (
        scored_pdf.p.rank()[scored_pdf.returned].mean() - (n_returned + 1) / 2
    ) / n_kept
    assert roc_auc > 0.68
    assert scored_pdf.p.mean() == pytest.approx(scored_pdf.returned.mean(), abs=0.03)

    cold_start_orders = [
        ("a", None, None, None),
        ("b", "new product", "new customer", None),
    ]
    scorecard_df = get_scorecard_store(spark, out).read()
    ((risk,),) = to_multiset(
        score_orders(
            create_literal_df(spark, cold_start_orders, ORDER_SCHEMA), scorecard_df
        ),
        "return_probability",
    )
    assert 0.1 < risk < 0.25


def test_return_risk_has_no_label_leakage(spark, awkward_dir, tmp_path):
    scores = dict(predict_order_return(spark, awkward_dir).drop("order_date").collect())
    tables = make_edge_case_tables(seed=1)
    tables["return_feed"] = [
        line for line in tables["return_feed"] if line[3] not in scores
    ]
    rescored_df = predict_order_return(
        spark, append_input_tables(tmp_path, tables)
    ).drop("order_date")
    assert scores and dict(rescored_df.collect()) == scores


@pytest.mark.parametrize("returned", [True, False])
def test_return_risk_fits_single_class_training_data(spark, returned):
    orders_df = create_literal_df(
        spark, [(f"A{n}", "P", None, returned) for n in range(30)], ORDER_SCHEMA
    )
    ((risk,),) = to_multiset(
        score_orders(orders_df, fit_scorecard(orders_df)), "return_probability"
    )
    assert 0 < risk < 1
    assert risk == pytest.approx(float(returned), abs=0.1)


def test_forecast_beats_naive_last_week_baseline(spark, sample_dir):
    weekly_sql = """SELECT product_id, date_trunc('week', return_date)::DATE, count(DISTINCT order_id)
                FROM current_orders JOIN return_lines USING (order_id)
                WHERE product_id IS NOT NULL AND return_date IS NOT NULL GROUP BY ALL"""
    actuals = Counter(
        {
            (product, week): n
            for product, week, n in query_duckdb(sample_dir, weekly_sql)
        }
    )
    forecast = {
        row[:2]: row[2] for row in forecast_product_returns(spark, sample_dir).collect()
    }
    known_products = {product for product, week in actuals if week < date(2024, 12, 2)}
    assert set(forecast) == {
        (p, date(2024, 12, day)) for p in known_products for day in (2, 9, 16, 23)
    }

    model_sse = sum((value - actuals[key]) ** 2 for key, value in forecast.items())
    naive_sse = sum(
        (actuals[key[0], date(2024, 11, 25)] - actuals[key]) ** 2 for key in forecast
    )
    assert model_sse < 0.7 * naive_sse
    assert sum(forecast.values()) == pytest.approx(
        sum(actuals[key] for key in forecast), rel=0.15
    )


def test_forecast_tracks_level_shifts_and_ignores_future_data(spark):
    cutoff = date(2024, 12, 2)

    def run_forecast(*series):
        rows = [
            (p, cutoff - timedelta(weeks=lag), n)
            for p, lags, n in series
            for lag in lags
        ]
        weekly_df = create_literal_df(
            spark, rows, "product_id string, return_week date, n_returned long"
        )
        return dict(forecast_weeks(weekly_df, cutoff).drop("return_week").collect())

    shifted = run_forecast(("old", range(13, 3000), 100), ("new", range(1, 13), 100))
    assert shifted == pytest.approx({"old": 0, "new": 100}, abs=2)
    assert run_forecast(("a", range(2, 30), 100), ("a", [1], 110))["a"] < 105
    assert run_forecast(("a", range(2, 30), 100), ("a", [1], 300))["a"] > 290
    assert run_forecast(
        ("a", [1], 6), ("a", [0, -1], 999), ("b", [0], 5)
    ) == pytest.approx({"a": 6})


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_ordered_by_return_share(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = segment_customers(spark, data_dir).collect()
    features_sql = """SELECT customer_id, count(*), count(*) FILTER (returned) / count(*)
               FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1"""
    assert to_multiset([row[:3] for row in customers]) == to_multiset(
        query_duckdb(data_dir, features_sql)
    )
    assert len({row[1:] for row in customers}) == len({row[1:3] for row in customers})

    points = np.array([(np.log(row.n_orders), row.return_share) for row in customers])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in customers])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[segments]) ** 2).sum() <= 0.25 * (points**2).sum()
    assert (nearest_segments == segments).mean() >= 0.95
    assert np.all(np.diff(centroids[:, 1]) > -1e-9)


@pytest.mark.parametrize(("n_returned", "segments"), [(0, [0, 0, 0]), (1, [1, 0, 0])])
def test_segmentation_handles_fewer_points_than_clusters(table, n_returned, segments):
    orders_df = table(
        "order_feed",
        [(1, n, BASE_TIMESTAMP, f"A{n}", f"C{n % 3}", "P", None) for n in range(9)],
    )
    returns_df = table(
        "return_feed",
        [(2, n, BASE_TIMESTAMP, f"A{n}", None, None) for n in range(n_returned)],
    )
    assert [
        row.segment
        for row in sorted(cluster_customers(orders_df, returns_df).collect())
    ] == segments


def evaluate_recommendations(spark, data_dir):
    """Validate the recommendations and return hit counts for the model and popularity baseline."""
    history_sql = """SELECT customer_id, product_id, order_date < DATE '2024-10-01', NOT returned
                 FROM current_orders WHERE customer_id || product_id || order_date IS NOT NULL"""
    past_products = defaultdict(set)
    kept_by_customers = defaultdict(set)
    holdout_products = defaultdict(set)
    for customer, product, is_past, is_kept in query_duckdb(data_dir, history_sql):
        if is_past:
            past_products[customer].add(product)
        if is_kept and is_past:
            kept_by_customers[product].add(customer)
        elif is_kept:
            holdout_products[customer].add(product)
    popular_products = sorted(
        kept_by_customers,
        key=lambda product: (-len(kept_by_customers[product]), product),
    )
    recommendations = defaultdict(dict)
    for customer, rank, product in recommend_kept_products(spark, data_dir).collect():
        recommendations[customer][rank] = product

    model_hits = baseline_hits = 0
    for customer in set().union(*kept_by_customers.values()):
        eligible = [
            product
            for product in popular_products
            if product not in past_products[customer]
        ]
        products_by_rank = recommendations.pop(customer, {})
        assert sorted(products_by_rank) == list(range(1, len(eligible[:5]) + 1))
        assert len(set(products_by_rank.values()) & set(eligible)) == len(
            products_by_rank
        )
        model_hits += bool(holdout_products[customer] & set(products_by_rank.values()))
        baseline_hits += bool(holdout_products[customer] & set(eligible[:5]))
    assert not recommendations
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline_on_holdout_orders(spark, sample_dir):
    model_hits, baseline_hits = evaluate_recommendations(spark, sample_dir)
    assert model_hits > 2 * baseline_hits


def test_recommendations_are_complete_for_customers_with_few_eligible_products(
    spark, tmp_path
):
    baskets = {
        "all": range(30),
        "all but two": range(28),
        "even": range(0, 30, 2),
        " ": [29],
    }
    pairs = [
        (customer, f"P{n}") for customer, basket in baskets.items() for n in basket
    ]
    pairs += [(None, "P1"), ("no product", ""), ("even", "P0")]
    orders = [
        (1, n, BASE_TIMESTAMP, f"A{n}", *pair, "2024-01-01")
        for n, pair in enumerate(pairs)
    ]
    tables = {
        "order_feed": orders,
        "return_feed": [(2, 1, BASE_TIMESTAMP, "A28", None, None)],
    }
    evaluate_recommendations(spark, append_input_tables(tmp_path, tables))


def test_topics_recover_injected_themes_and_map_typos_to_phrases(table):
    rng = random.Random(0)
    themes = [
        "battery charger cable flickers overheats".split(),
        "seam zipper button torn frayed".split(),
        "courier depot delayed tracking doorstep".split(),
    ]
    theme_by_note = {
        f"The {' and '.join(rng.sample(words, 3))}, {rng.choice(['sadly', 'thanks'])}": theme
        for theme, words in enumerate(themes)
        for _ in range(40)
    }
    reasons = [
        *theme_by_note,
        *["Too small"] * 200,
        "TOO  SMLAL",
        "???",
        "gibberish",
        "",
        None,
    ]
    returns_df = table(
        "return_feed",
        [(1, n, BASE_TIMESTAMP, "A", text, None) for n, text in enumerate(reasons)],
    )
    rows = assign_topics(returns_df, fit_topics(returns_df, n_themes=3)).collect()
    topics = {row.return_reason: (row.topic_kind, row.topic) for row in rows}

    assert len(rows) == len(reasons)
    assert topics["TOO  SMLAL"] == topics["Too small"] == ("phrase", "too small")
    assert topics["???"] == topics["gibberish"] == ("other", "(other)")
    assert topics[None] == ("blank", "(blank)")
    for note, theme in theme_by_note.items():
        assert topics[note][0] == "theme"
        assert set(topics[note][1].split()) == set(themes[theme])


BATTERY_NOTES = [
    f"The battery {fault} {context}"
    for fault in ("started smoking", "was smoking and swollen", "got swollen")
    for context in ("overnight", "while charging", "on my desk", "yesterday")
]


def get_topics_by_reason(table, reasons: list[str]) -> dict[str, str]:
    returns_df = table(
        "return_feed",
        [(1, n, BASE_TIMESTAMP, "A", text, None) for n, text in enumerate(reasons)],
    )
    topics_df = assign_topics(returns_df, fit_topics(returns_df)).select(
        "return_reason", "topic"
    )
    return dict(topics_df.distinct().collect())


def test_rare_new_theme_is_detected_among_sample_notes(spark, table, large_sample_dir):
    sample_notes = (
        read_table(spark, large_sample_dir, "return_feed")
        .select("return_reason")
        .toArrow()
    )
    topics = get_topics_by_reason(table, sample_notes[0].to_pylist() + BATTERY_NOTES)
    assert all(topics[note].startswith("battery") for note in BATTERY_NOTES)
    long_note_topics = [topic for note, topic in topics.items() if len(note or "") > 60]
    assert long_note_topics.count("(other)") < 0.05 * len(long_note_topics)


def test_rare_new_theme_is_detected_among_many_more_frequent_words(table):
    words = [
        "".join(letters) for letters in itertools.product("bcdfghjklm", repeat=4)
    ] * 13
    random.Random(0).shuffle(words)
    noise = [" ".join(batch) for batch in itertools.batched(words, 100)]
    topics = get_topics_by_reason(table, noise + BATTERY_NOTES)
    assert all(topics[note].startswith("battery") for note in BATTERY_NOTES)
    assert {topics[note] for note in noise} == {"(other)"}


@pytest.mark.parametrize(
    "notes", [["lid cracked badly"], ["lid cracked badly", "zip sticks often"]]
)
def test_topics_handle_fewer_distinct_notes_than_clusters(table, notes):
    topics = get_topics_by_reason(
        table, [note + suffix for note in notes for suffix in ("", "!", "?")]
    )
    assert all(set(topics[note].split()) == set(note.split()) for note in notes)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_return_gets_one_topic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assigned_df = return_note_topics(spark, data_dir).where(F.col("topic") != "")
    expected = query_duckdb(data_dir, "SELECT file_id, line_no FROM return_feed")
    assert to_multiset(assigned_df, "file_id", "line_no") == to_multiset(expected)


def test_anomalous_files_are_flagged_against_stored_baseline(
    spark, table, tmp_path, out
):
    rng = random.Random(0)

    def make_file(
        file_id,
        n_rows=100,
        line_step=1,
        size_factor=1,
        id_format="A{:05}",
        product="P",
        order_date="2024-05-30",
    ):
        lines = [
            (
                file_id,
                1 + n * line_step,
                BASE_TIMESTAMP,
                id_format.format(n),
                "C",
                product,
                order_date,
            )
            for n in range(n_rows)
        ]
        metadata = (
            file_id,
            None,
            "orders",
            "bucket",
            "orders.csv",
            BASE_TIMESTAMP,
            (43 + 22 * n_rows) * size_factor,
        )
        return metadata, lines

    def make_tables(files):
        lines = [line for _, file_lines in files for line in file_lines]
        return {"feed_files": [metadata for metadata, _ in files], "order_feed": lines}

    baseline_tables = make_tables(
        [make_file(n, n_rows=rng.randrange(50, 200)) for n in range(40)]
    )
    assert (
        flag_unusual_uploads(spark, append_input_tables(tmp_path, baseline_tables), out)
        .where("is_unusual")
        .isEmpty()
    )

    cases = {
        None: make_file(100),
        "no_rows": make_file(101, n_rows=0),
        "row_count_low": make_file(102, n_rows=2),
        "row_count_high": make_file(103, n_rows=3000),
        "size_against_content_high": make_file(104, size_factor=3),
        "missing_lines_high": make_file(105, line_step=3),
        "blank_values_high": make_file(106, product=None),
        "unreadable_dates_high": make_file(107, order_date="30/05/2024"),
        "implausible_dates_high": make_file(108, order_date="2014-05-30"),
        "repeated_ids_high": make_file(109, id_format="A00000"),
    }
    input_dfs = [
        table(name, rows) for name, rows in make_tables(cases.values()).items()
    ]
    baseline_df = VersionedTable(spark, out, "file_norms").read()
    scored_df = score_files(
        compute_file_metrics(*input_dfs, table("return_feed", [])), baseline_df
    )
    assert [row.reasons for row in sorted(scored_df.collect())] == list(cases)


def test_sample_files_truncated_at_random_offset_are_flagged(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    lines_by_file = defaultdict(list)
    for line in query_duckdb(
        sample_dir, "SELECT * FROM order_feed ORDER BY file_id, line_no"
    ):
        lines_by_file[line[0]].append(line)
    files = {
        file[0]: file for file in query_duckdb(sample_dir, "SELECT * FROM feed_files")
    }
    truncated_ids = rng.sample(sorted(lines_by_file), len(lines_by_file) // 3)
    for file_id in truncated_ids:
        original_lines = lines_by_file[file_id]
        *intact_lines, last_line = original_lines[: rng.randint(1, len(original_lines))]
        record = ",".join(field or "" for field in last_line[3:])
        fields = record[: rng.randrange(1, len(record))].split(",")
        lines_by_file[file_id] = [
            *intact_lines,
            (*last_line[:3], *fields, *[None] * (4 - len(fields))),
        ]
        files[file_id] = (
            *files[file_id][:-1],
            files[file_id][-1] * (len(intact_lines) + 2) // (len(original_lines) + 1),
        )

    tables = {
        "feed_files": files.values(),
        "order_feed": itertools.chain(*lines_by_file.values()),
    }
    scored_rows = flag_unusual_uploads(
        spark, append_input_tables(tmp_path, tables)
    ).collect()
    flagged_ids = {
        row.file_id for row in scored_rows if "ends_mid_line" in (row.reasons or "")
    }
    assert len(flagged_ids & set(truncated_ids)) > 0.8 * len(truncated_ids)
    assert len(flagged_ids - set(truncated_ids)) < 0.02 * len(lines_by_file)


def test_resent_file_truncated_at_line_boundary_is_flagged(spark, tmp_path):
    order_ids_by_file = {1: "ABCDE", 2: "ABC", 3: "ABCDE", 4: "AXC", 5: "AXC"}
    files = [
        (n, 7, "orders", "bucket", "orders.csv", BASE_TIMESTAMP, 99)
        for n in order_ids_by_file
    ]
    lines = [
        (file_id, line_no, BASE_TIMESTAMP, order_id, "C", "P", "2024-05-30")
        for file_id, order_ids in order_ids_by_file.items()
        for line_no, order_id in enumerate(order_ids)
    ]
    scored_df = flag_unusual_uploads(
        spark, append_input_tables(tmp_path, {"feed_files": files, "order_feed": lines})
    )
    assert to_multiset(
        scored_df.where("is_unusual"), "file_id", "reasons"
    ) == to_multiset([(2, "cut_copy_of_previous_file")])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_delivery_gets_a_finite_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_rows = flag_unusual_uploads(spark, data_dir).collect()
    assert to_multiset([row[:1] for row in scored_rows]) == to_multiset(
        query_duckdb(data_dir, "SELECT file_id FROM deliveries")
    )
    assert all(np.isfinite(row.anomaly_score) for row in scored_rows)
    assert all(row.is_unusual == (row.reasons is not None) for row in scored_rows)
