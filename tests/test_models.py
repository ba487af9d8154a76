"""Tests that models beat baselines on held-out days and handle edge cases and degenerate input."""

import random

import pyarrow.parquet as pq
import pytest

from tests import scoring
from tests.building import (
    timestamp_at,
    create_dataframe,
    message,
    assign_offsets,
    payload,
    topic,
    write_tables,
)
from tests.comparing import run_query, assert_same_rows, collect_rows
from tillstream.models import segments
from tillstream.models.amounts import estimate_amounts
from tillstream.models.baskets import mine_association_rules
from tillstream.models.common import crowd_weight
from tillstream.models.forecast import forecast_sales
from tillstream.models.nationality import infer_nationality
from tillstream.models.recommend import recommend
from tillstream.plans.predictions import jobs
from tillstream.schemas import DETAIL_WRITE_SCHEMA
from tillstream.sources.tables import DETAILS, MESSAGES


def test_customers_are_assigned_to_nearest_centroid(spark, data_dir):
    result = jobs.customer_segments(spark, data_dir)
    assert scoring.nearest_centroid_accuracy(result, data_dir) >= 0.99


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segments_separate_few_distinct_customers_from_identical_majority(
    spark, tmp_path, kinds
):
    amounts = [10.0] * 300 + [10.01, 10.02, 10.03, 1e6, 10.04][: kinds - 1]
    rows = [
        {"email": f"{i}@x", "tran_amount": amount, "written_at": timestamp_at()}
        for i, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, {DETAILS: rows})
    assert (
        scoring.nearest_centroid_accuracy(
            jobs.customer_segments(spark, data_dir), data_dir
        )
        == 1
    )


def test_nationality_accuracy_is_comparable_to_state_baseline(spark, sample_dir):
    result = jobs.infer_missing_nationality(spark, sample_dir)
    accuracy = scoring.score_nationality(result, sample_dir)
    assert accuracy.model >= accuracy.rule - 0.02


def test_amount_estimates_beat_product_median_baseline(spark, sample_dir):
    error = scoring.score_amounts(
        jobs.estimate_missing_amounts(spark, sample_dir), sample_dir
    )
    assert error.model < error.rule


def test_forecast_beats_hourly_mean_baseline(spark, sample_dir):
    error = scoring.score_forecast(
        jobs.forecast_hourly_sales(spark, sample_dir), sample_dir
    )
    assert error.model < error.rule


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    hits = scoring.score_offers(jobs.recommend_products(spark, sample_dir), sample_dir)
    assert hits.model > 1.2 * hits.rule


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (jobs.infer_missing_nationality, scoring.score_nationality),
        (jobs.estimate_missing_amounts, scoring.score_amounts),
        (jobs.forecast_hourly_sales, scoring.score_forecast),
        (jobs.recommend_products, scoring.score_offers),
    ],
)
def test_results_are_complete_and_valid_on_edge_cases(
    spark, strained, awkward_dir, job, check
):
    check(job(spark, awkward_dir), awkward_dir)


def test_no_predictions_without_training_data(spark):
    messages = topic(spark, message(payload("ann")))
    details = create_dataframe(
        spark,
        [{"state": "A", "nationality": "IE", "written_at": timestamp_at()}],
        DETAIL_WRITE_SCHEMA,
    )

    assert estimate_amounts(messages).collect() == [(0, 0, 10.0, True, None)]
    assert infer_nationality(details).collect() == [(None, None, None, "A", None, None)]
    assert forecast_sales(messages).collect() == []
    assert recommend(messages).collect() == []


def test_held_out_rows_do_not_leak_into_training(spark):
    def make_sale(amount: float, days: int) -> dict:
        return message(payload("ann", amount=amount), timestamp_at(days=days))

    def make_detail_row(country: str, days: int) -> dict:
        return {
            "state": "A",
            "nationality": country,
            "written_at": timestamp_at(days=days),
        }

    estimates = estimate_amounts(
        topic(spark, make_sale(5.0, 0), make_sale(900.0, 1), make_sale(None, 3))
    )
    assert [row.estimated_amount for row in estimates.collect()] == pytest.approx(
        [5.0] * 3
    )

    details = create_dataframe(
        spark,
        [make_detail_row("IE", 0), make_detail_row("DE", 1), make_detail_row("DE", 14)],
        DETAIL_WRITE_SCHEMA,
    )
    assert infer_nationality(details).first()[4:] == ("IE", 1.0)


def test_nationality_is_inferred_from_city_when_state_is_missing(spark):
    training_rows = [
        {
            "first_name": name,
            "city": city,
            "nationality": country,
            "written_at": timestamp_at(),
        }
        for city, country, names in [("Cork", "IE", "abc"), ("Bonn", "DE", "abcdefg")]
        for name in names
    ]
    unlabeled_row = {
        "first_name": "g",
        "city": "Cork",
        "written_at": timestamp_at(days=20),
    }
    result = infer_nationality(
        create_dataframe(spark, [*training_rows, unlabeled_row], DETAIL_WRITE_SCHEMA)
    )
    assert (
        result.filter("first_name = 'g' AND city = 'Cork'")
        .first()
        .predicted_nationality
        == "IE"
    )


def test_nationality_inference_ignores_duplicate_sales(spark):
    def make_detail_row(name: str, country: str) -> dict:
        return {
            "first_name": name,
            "state": "Munster",
            "nationality": country,
            "written_at": timestamp_at(),
        }

    unique_rows = [
        *(make_detail_row(name, "IE") for name in "abcdef"),
        make_detail_row("g", "DE"),
        {"written_at": timestamp_at(days=20)},
    ]
    results = (
        set(
            infer_nationality(
                create_dataframe(spark, rows, DETAIL_WRITE_SCHEMA)
            ).collect()
        )
        for rows in (unique_rows, unique_rows + [make_detail_row("g", "DE")] * 50)
    )
    assert next(results) == next(results)


def test_forecast_is_robust_to_one_off_bulk_order(spark):
    regular_sales = [
        message(payload("ann"), timestamp_at(days=day)) for day in range(16)
    ]
    bulk_order = message(payload(*["club"] * 300), timestamp_at(days=7))
    forecast = (
        forecast_sales(topic(spark, *regular_sales, bulk_order))
        .filter("actual_sales = 1")
        .collect()
    )
    hourly_mean = 1 + 300 / 14
    assert len(forecast) == 2 and all(
        0.5 < row.forecast_sales <= hourly_mean for row in forecast
    )


def test_forecast_captures_weekend_seasonality(spark, tmp_path):
    def make_message(sale_count: int, **time_offset: int) -> dict:
        return message(
            {"results": [{}] * sale_count, "nationality": "IE"},
            timestamp_at(**time_offset),
        )

    # The sixteen days run from a Saturday to a Sunday.
    regular_sales = [make_message(100, hours=hour) for hour in range(-36, 16 * 24 - 36)]
    peak_sales = [make_message(2000, days=day) for day in (-1, 0, 6, 7, 13, 14)]
    for start_day in (0, 2):
        messages = assign_offsets(
            regular_sales[24 * start_day :] + peak_sales[start_day:]
        )
        data_dir = write_tables(tmp_path / str(start_day), {MESSAGES: messages})
        error = scoring.score_forecast(
            jobs.forecast_hourly_sales(spark, data_dir), data_dir
        )
        assert error.model < (1.1 if start_day else 0.1) * error.rule


def test_amount_estimate_reflects_account_spending_level(spark):
    typical_sales = [message(payload(f"account {i}", amount=10.0)) for i in range(200)]
    high_value_sales = [message(payload("lavish", amount=100.0))] * 50
    held_out_sale = message(payload("lavish", amount=None), timestamp_at(days=9))
    estimate = (
        estimate_amounts(topic(spark, *typical_sales, *high_value_sales, held_out_sale))
        .filter("held_out")
        .first()
    )
    assert estimate.estimated_amount == pytest.approx(100, rel=0.05)


def test_segmentation_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        jobs.customer_segments(spark, sample_dir)


def test_recommendations_prefer_same_product_family_and_exclude_purchased_products(
    spark,
):
    def make_purchases(account: str, *products: str) -> list[dict]:
        return [message(payload(account, product=product)) for product in products]

    sales = [message(b"ping", timestamp_at(days=9)), *make_purchases("new", "TOY-1")]
    sales += make_purchases("hoarder", "TOY-1", "TOY-2", "HOM-1", "HOM-2")
    for i in range(9):
        sales += make_purchases(f"home{i}", "HOM-1", "HOM-2")
        sales += make_purchases(f"child{i // 3}", "TOY-1", "TOY-2")

    recommendations = recommend(topic(spark, *sales), offers=2).filter(
        "username IN ('new', 'hoarder')"
    )
    assert sorted(row[:3] for row in recommendations.collect()) == [
        ("new", 1, "TOY-2"),
        ("new", 2, "HOM-1"),
    ]


def test_account_buying_all_products_counts_once_per_itemset(spark):
    def make_purchase(product: int) -> dict:
        return message(
            payload("guest", f"pair {product // 2}", product=f"{product:04}")
        )

    rules = mine_association_rules(
        topic(spark, *map(make_purchase, range(900))), min_buyers=2
    ).collect()
    assert len(rules) == 900
    assert min(rules) == (["0000"], "0001", 2, 1.0, 451 / 2)


def test_prior_weight_is_high_only_when_groups_are_uninformative(spark):
    def compute_prior_weight(*counts: tuple) -> float:
        counts_df = spark.createDataFrame(counts, "shop string, card string, count int")
        return crowd_weight(counts_df, "shop", "card").first().crowd_weight

    assert compute_prior_weight(("a", "x", 50), ("b", "y", 50)) < 1
    assert (
        compute_prior_weight(
            ("a", "x", 25), ("a", "y", 25), ("b", "x", 25), ("b", "y", 25)
        )
        > 1000
    )
    assert compute_prior_weight(("a", "x", 1)) > 1000


def test_injected_anomalies_are_flagged_with_correct_reason(spark, strained, tmp_path):
    rng = random.Random(0)
    history = [
        {
            "email": email,
            "city": f"town {i}" if email == "guest@x" else "Cork",
            "state": "Munster",
            "tran_amount": round(rng.random() * source_amount, 2),
            "written_at": timestamp_at(days=-30 - (0 if email == "guest@x" else i)),
        }
        for email, source_amount in [("ann@x", 20), ("rich@x", 5000), ("guest@x", 20)]
        for i in range(60)
    ]
    history_timestamp = timestamp_at(days=-30)
    history += [
        {
            "email": f"{i}@x",
            "tran_amount": rng.lognormvariate(2, 1.5),
            "written_at": history_timestamp,
        }
        for i in range(300)
    ]

    def make_sale(offset, email, amount=20.0, city="Cork", hours=None):
        user = {"email": email, "location": {"city": city, "state": "Munster"}}
        return message(
            payload(user, amount=amount),
            timestamp_at(hours=hours or offset),
            offset=offset,
        )

    live_messages = [
        make_sale(1, "ann@x"),
        make_sale(2, " ANN@x", amount=5000.0),
        make_sale(3, "rich@x", amount=5000.0),
        make_sale(4, "ann@x", city="Bonn"),
        make_sale(5, "guest@x", city="Bonn"),
        make_sale(6, "ann@x", amount=-20.0, city=None),
        make_sale(7, "stranger@x", city="Bonn"),
        make_sale(8, None, amount=1e12),
        *(make_sale(10 + i, "ann@x", hours=50) for i in range(6)),
        *(make_sale(20 + i, "guest@x", hours=50) for i in range(9)),
        message(
            payload(*[{"email": "guest@x"}] * 300, amount=20.0),
            timestamp_at(hours=60),
            offset=30,
        ),
        make_sale(40, "bot@x", hours=60),
        message(
            payload(*[{"email": "bot@x"}] * 300, amount=20.0),
            timestamp_at(hours=60),
            offset=41,
        ),
        make_sale(42, "bot@x", hours=60),
        make_sale(43, "ann@x", city="Bonn", hours=70),
    ]
    data_dir = write_tables(
        tmp_path, {DETAILS: history, MESSAGES: assign_offsets(live_messages)}, files=3
    )
    rows = jobs.flag_unusual_sales(spark, data_dir).collect()
    flags_by_offset = {row.msg_offset: row[-3:] for row in rows}

    assert flags_by_offset.pop(2) == (True, False, False)
    assert flags_by_offset.pop(4) == (False, True, False)
    # Ann's burst arrives as two sales per micro-batch; only the last two push it over the threshold.
    assert flags_by_offset == dict.fromkeys(
        [*range(10, 16), 30, 40, 41, 42], (False, False, True)
    )
    assert len(rows) == 2 + 6 + 300 + 302


def test_anomaly_flags_are_independent_of_batching(
    spark, sample_dir, tmp_path, request
):
    single_batch_rows = collect_rows(
        jobs.flag_unusual_sales(spark, sample_dir).drop("usual_amount")
    )
    rows_by_table = {
        table: pq.read_table(table.path(sample_dir)).to_pylist()
        for table in (DETAILS, MESSAGES)
    }
    data_dir = write_tables(tmp_path, rows_by_table, files=3)
    request.getfixturevalue("strained")
    assert_same_rows(
        jobs.flag_unusual_sales(spark, data_dir).drop("usual_amount"), single_batch_rows
    )
    assert all(
        any(row[flag_index] for row in single_batch_rows) for flag_index in (-3, -2, -1)
    )


def test_flagged_sales_are_rare_and_unique(spark, large_sample_dir):
    flagged = [
        row[:3] for row in jobs.flag_unusual_sales(spark, large_sample_dir).collect()
    ]
    sales = set(
        run_query(
            large_sample_dir, "SELECT msg_partition, msg_offset, user_pos FROM sales"
        )
    )
    assert len(set(flagged) & sales) == len(flagged)
    assert 0 < len(flagged) < 0.1 * len(sales)
