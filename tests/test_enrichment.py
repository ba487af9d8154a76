"""Tests for the range, distribution, independence and determinism of the four sampled columns."""

import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests.building import message, payload, topic
from tillstream.functions.draws import RandomSampler, OffsetSampler, TokenSampler
from tillstream.operators.enrich import enrich_sales
from tillstream.schemas import RANDOMIZED_COLUMNS, RAW_SCHEMA

ALL_SAMPLERS = pytest.mark.parametrize(
    "draws", [RandomSampler(), OffsetSampler(), TokenSampler()], ids=repr
)


def collect_sampled_values(messages, sampler):
    sales = enrich_sales(
        messages, ["msg_offset", "user_pos", *RANDOMIZED_COLUMNS], sampler
    )
    return [row[2:] for row in sorted(sales.collect(), key=lambda row: row[:2])]


def test_enriched_sales_match_raw_schema(spark):
    sales = enrich_sales(topic(spark, message(payload({"registered": 1710037800}))))
    assert sales.schema.simpleString() == RAW_SCHEMA.simpleString()
    assert sales.first().tran_date == "2024-03-10 02:30:00"


@ALL_SAMPLERS
def test_sampled_values_are_uniform_and_independent(spark, draws):
    payloads = (
        payload(
            *["u"] * 100,
            cards=["0", "1", "1", "2"],
            product="p",
            amount=50.0,
            seed=str(n),
        )
        for n in range(400)
    )
    rows = collect_sampled_values(topic(spark, *map(message, payloads)), draws)
    values = np.array(
        [
            (int(user[1:]), int(card), int(item[1:]), amount)
            for user, card, item, amount in rows
        ]
    )

    assert values.min(axis=0)[:3].tolist() == [0, 0, 0]
    assert values.max(axis=0)[:3].tolist() == [1000, 2, 100]
    assert all(0 <= amount <= 50 and round(amount, 2) == amount for *_, amount in rows)
    assert values.mean(axis=0) == pytest.approx([500, 1, 50, 25], rel=0.03)
    assert Counter(values[:, 1])[1] == pytest.approx(20_000, rel=0.04)
    boundary_count = np.isin(values[:, 2], [0, 100]).sum()
    assert boundary_count == pytest.approx(400, rel=0.35)

    with_next_sale = np.hstack([values[:-1], values[1:]])
    assert np.abs(np.corrcoef(with_next_sale.T) - np.eye(8)).max() < 0.035


@ALL_SAMPLERS
def test_missing_inputs_return_null(spark, draws):
    payloads = [
        payload({}, cards=cards, product=None, amount=None)
        for cards in (None, [], [None])
    ]
    assert (
        collect_sampled_values(topic(spark, *map(message, payloads)), draws)
        == [(None,) * 4] * 3
    )


def test_offset_sampler_is_deterministic_on_replay_but_differs_on_resend(spark):
    resent_messages = topic(spark, *[message(payload("ann", amount=1e6))] * 20)
    first_run = collect_sampled_values(resent_messages, OffsetSampler())

    assert (
        collect_sampled_values(resent_messages.repartition(7), OffsetSampler())
        == first_run
    )
    assert len(set(first_run)) == 20
    assert set(first_run).isdisjoint(
        collect_sampled_values(resent_messages, OffsetSampler(seed=1))
    )


def test_token_sampler_returns_same_values_on_resend(spark):
    rows = collect_sampled_values(
        topic(spark, *[message(payload("ann", "ann", seed="t"))] * 2), TokenSampler()
    )
    assert rows[:2] == rows[2:] and rows[0] != rows[1]


def test_token_sampler_amounts_are_exact_at_any_magnitude(spark):
    amounts = [
        0.0,
        -0.0,
        -0.004,
        0.005,
        1.005,
        -2.675,
        999999999.99,
        8e13,
        1e22,
        -1e300,
    ]
    hash_bits = int(hashlib.md5(b"|0|amt").hexdigest()[:8], 16)

    def expected_amount(amount: float) -> float:
        cents = int((Decimal(repr(abs(amount))) * 100).to_integral_value(ROUND_HALF_UP))
        return (-1 if amount < 0 else 1) * ((hash_bits * cents + 2**31) >> 32) / 100

    messages = topic(
        spark, *(message(payload("ann", amount=amount)) for amount in amounts)
    )
    actual = [row[3] for row in collect_sampled_values(messages, TokenSampler())]
    assert list(map(repr, actual[:-2])) == [
        repr(expected_amount(amount)) for amount in amounts[:-2]
    ]
    assert actual[-2:] == pytest.approx(
        [expected_amount(amount) for amount in amounts[-2:]], rel=1e-15
    )
