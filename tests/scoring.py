"""Validate model outputs by brute force and evaluate them on the holdout period.

Each ``score_*`` function validates the structure of a result and returns the model's score
alongside the score of a rule-based baseline.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from statistics import fmean, median
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tests.comparing import run_query, assert_same_rows, collect_rows


class Scores(NamedTuple):
    model: float
    rule: float


def nearest_centroid_accuracy(result: DataFrame, data_dir: str) -> float:
    rows = collect_rows(result)
    rfm_query = """SELECT customer, count(*), coalesce(sum(money), 0)::DOUBLE,
        (SELECT max(written_at)::DATE FROM details) - max(written_at)::DATE
        FROM details WHERE customer IS NOT NULL GROUP BY customer"""
    assert_same_rows([row[:4] for row in rows], run_query(data_dir, rfm_query))

    features = np.array(
        [(math.log(row[1]), math.log1p(max(row[2], 0)), row[3]) for row in rows]
    )
    scaled = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), 1
    )
    segments = np.array([row[4] for row in rows])
    num_distinct_points = len(np.unique(features, axis=0))
    segment_ids = np.unique(segments)
    assert set(segment_ids) <= set(range(5)) and len(segment_ids) == min(
        5, num_distinct_points
    )
    assert (
        len(np.unique(np.column_stack([features, segments]), axis=0))
        == num_distinct_points
    )

    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    return float(np.mean(segment_ids[distances.argmin(axis=1)] == segments))


def score_nationality(result: DataFrame, data_dir: str) -> Scores:
    """Return accuracy for the model and a baseline predicting each state's most common country."""
    rows = collect_rows(result)
    predictions = {row[:4]: row[4] for row in rows}
    details = run_query(
        data_dir,
        """SELECT (first_name, last_name, city, state), nationality,
        max(written_at::DATE) OVER () - written_at::DATE < 14 FROM details""",
    )
    labelled = [row for row in details if re.fullmatch("[A-Z]{2}", row[1] or "")]
    label_counts = Counter()
    counts_by_state = defaultdict(Counter)
    for person, label, is_holdout in labelled:
        if not is_holdout:
            label_counts[label] += 1
            counts_by_state[person[3]][label] += 1
    counts_by_state[None] = label_counts

    assert len(rows) == len(predictions) and predictions.keys() == {
        row[0] for row in details
    }
    assert all(row[4] in label_counts and 0 <= row[5] <= 1 for row in rows)
    baseline = {
        state: max(sorted(counts), key=counts.get)
        for state, counts in counts_by_state.items()
    }
    holdout = [(person, label) for person, label, is_holdout in labelled if is_holdout]
    return Scores(
        fmean(predictions[person] == label for person, label in holdout),
        fmean(
            baseline.get(person[3], baseline[None]) == label
            for person, label in holdout
        ),
    )


def score_amounts(result: DataFrame, data_dir: str) -> Scores:
    """Return log-scale mean absolute error for the model and a per-product median baseline."""
    rows = collect_rows(result)
    messages = run_query(
        data_dir,
        """SELECT msg_partition, msg_offset, tran_amount,
        max(sent_at::DATE) OVER () - sent_at::DATE < 3,
        product_id, nationality, items[1] ->> '$.user.username'
        FROM messages QUALIFY sale_count > 0""",
    )
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in messages])
    predictions = {row[:2]: row[4] for row in rows}
    assert all(0 < prediction < math.inf for prediction in predictions.values())
    distinct_features = {row[4:] for row in messages}
    assert len({(row[4:], predictions[row[:2]]) for row in messages}) == len(
        distinct_features
    )

    train_amounts, holdout = defaultdict(list), []
    for partition, offset, amount, is_holdout, product, _, _ in messages:
        if amount and amount > 0 and is_holdout:
            holdout.append((amount, predictions[partition, offset], product))
        elif amount and amount > 0:
            for group in {product, None}:
                train_amounts[group].append(amount)
    medians = {product: median(amounts) for product, amounts in train_amounts.items()}
    return Scores(
        fmean(abs(math.log(prediction / amount)) for amount, prediction, _ in holdout),
        fmean(
            abs(math.log(medians.get(product, medians[None]) / amount))
            for amount, _, product in holdout
        ),
    )


def score_forecast(result: DataFrame, data_dir: str) -> Scores:
    """Return RMSE for the model and a baseline predicting the mean per country and hour of day."""
    rows = collect_rows(result)
    ((min_date, max_date),) = run_query(
        data_dir, "SELECT min(sent_at)::DATE, max(sent_at)::DATE FROM messages"
    )
    cutoff = datetime.combine(max_date - timedelta(days=1), time())
    actual = Counter(
        run_query(
            data_dir, "SELECT nationality, date_trunc('hour', sent_at) FROM sales"
        )
    )
    baseline = Counter()
    for (country, hour), count in actual.items():
        if hour < cutoff:
            baseline[country, hour.hour] += count / (cutoff.date() - min_date).days

    hours = [cutoff + timedelta(hours=i) for i in range(48)]
    countries = {country for country, _ in baseline}
    expected = [
        (country, hour, actual[country, hour])
        for country in countries
        for hour in hours
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)
    return Scores(
        math.sqrt(fmean((forecast - count) ** 2 for _, _, count, forecast in rows)),
        math.sqrt(
            fmean(
                (baseline[country, hour.hour] - count) ** 2
                for country, hour, count, _ in rows
            )
        ),
    )


def score_offers(result: DataFrame, data_dir: str) -> Scores:
    """Count accounts that later bought a recommended product (model vs. best-seller baseline)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    offers = defaultdict(list)
    for account, product, is_holdout in run_query(
        data_dir,
        """SELECT username, product_id,
        (SELECT max(sent_at)::DATE FROM messages) - sent_at::DATE < 3
        FROM account_sales WHERE product_id IS NOT NULL""",
    ):
        (holdout if is_holdout else train)[account].add(product)
    for account, *offer in sorted(collect_rows(result)):
        offers[account].append(offer)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert offers.keys() <= train.keys()
    hits = Counter()
    for account, purchased in train.items():
        candidates = [product for product in best_sellers if product not in purchased]
        ranks, products, scores = (
            [offer[i] for offer in offers[account]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products).intersection(candidates)) == len(ranks)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        hits["model"] += not holdout[account].isdisjoint(products)
        hits["rule"] += not holdout[account].isdisjoint(candidates[:10])
    return Scores(hits["model"], hits["rule"])
