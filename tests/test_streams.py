"""Tests for streaming behaviour across micro-batches and restarts."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from tests.building import (
    append_parquet_file,
    timestamp_at,
    remove_last_commit,
    message,
    assign_offsets,
    payload,
)
from tests.comparing import assert_same_rows, collect_rows
from tillstream.operators import count_logs, dashboard
from tillstream.operators.totals import COUNTRY_COUNT
from tillstream.plans.customers import jobs as customers
from tillstream.plans.ingest import jobs as ingest
from tillstream.plans.predictions import jobs as predictions
from tillstream.plans.totals import jobs as totals
from tillstream.schemas import ENVELOPE_SCHEMA
from tillstream.sources.tables import DETAILS, MESSAGES
from tillstream.streaming import accounts, alerts
from tillstream.streaming.accounts import heavy_hitter_table, get_heavy_hitters
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, start
from tillstream.streaming.totals import (
    TotalsLog,
    hourly_sales_table,
    start_hourly_sales,
)


class FakeTopic:
    """A file-backed topic. ``run`` appends messages and restarts a job to consume them."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.data_dir = f"{folder}/data"
        self.out = folder / "out"
        self.sent = 0

    def send(self, *messages):
        append_parquet_file(
            self.data_dir, MESSAGES, assign_offsets(messages, self.sent)
        )
        self.sent += len(messages)

    def run(self, job, *messages, **options):
        self.send(*messages)
        return job(self.spark, self.data_dir, str(self.out), **options)

    def everything(self):
        return MESSAGES.read(self.spark, self.data_dir)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path)


def sale(seconds=0, **fields):
    return message(payload("ann", **fields), timestamp_at(seconds))


def test_totals_log_appends_running_totals_for_updated_groups_only(spark, feed):
    batches = [["US"], ["US", "IE"], ["US", "US", None], ["IE"]]
    for epoch_id, countries in enumerate(batches):
        sales = [sale(5 * epoch_id, nationality=country) for country in countries]
        totals_df = feed.run(totals.stream_country_count, *sales)
    assert dict(totals_df.collect()) == {"US": 4, "IE": 2, None: 0}

    log_df = TotalsLog(spark, f"{feed.out}/country_count_log", COUNTRY_COUNT).read()
    expected = [
        (0, "US", 1),
        (1, "US", 2),
        (1, "IE", 1),
        (2, "US", 4),
        (2, None, 0),
        (3, "IE", 2),
    ]
    assert_same_rows(log_df.select("epoch_id", *COUNTRY_COUNT.schema.names), expected)
    assert_same_rows(
        count_logs.rebuild_logs(feed.everything(), 5)[COUNTRY_COUNT], expected
    )

    updates_df = count_logs.assign_update_ids(log_df, COUNTRY_COUNT)
    assert dashboard.sum_recent_updates(updates_df, COUNTRY_COUNT).collect() == [
        ("IE", 3),
        ("US", 7),
    ]
    assert dashboard.sum_recent_updates(
        updates_df, COUNTRY_COUNT, depth=1
    ).collect() == [("IE", 2)]
    hourly_df = count_logs.hourly_increments(updates_df, COUNTRY_COUNT)
    assert dict(hourly_df.groupBy("nationality").sum("new_sales").collect()) == {
        "US": 4,
        "IE": 2,
    }


def test_console_prints_all_groups_without_truncation(feed, capsys):
    countries = [
        f"{i} a country with a name far longer than a column" for i in range(30)
    ]
    sales = [sale(nationality=country) for country in countries]
    assert (
        feed.run(totals.stream_year_country_total, *sales, console=True).count() == 30
    )
    stdout = capsys.readouterr().out
    assert all(country in stdout for country in countries)


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_raw_archive,
        ingest.ingest_detail_table,
        totals.stream_card_type_count,
        totals.stream_card_type_total,
        totals.stream_year_country_total,
    ],
)
def test_sampled_values_are_unchanged_after_crash_recovery(spark, feed, job):
    sales = [sale(cards=["Credit", "Debit"])] * 10
    feed.run(job, *sales)
    remove_last_commit(feed.out)
    assert_same_rows(feed.run(job, *sales), collect_rows(job(spark, feed.data_dir)))


def test_resent_message_is_deduplicated_after_restart(spark, feed):
    feed.run(ingest.stream_drop_resends, sale(seed="a"))
    remove_last_commit(feed.out)
    resend = {**sale(10**7, seed="a"), "msg_partition": 1}
    deduplicated_df = feed.run(
        ingest.stream_drop_resends, resend, sale(seed="a", amount=1)
    )

    assert sorted(row.msg_offset for row in deduplicated_df.collect()) == [0, 2]
    stored_df = spark.read.parquet(f"{feed.out}/first_copies").select(
        *ENVELOPE_SCHEMA.names
    )
    assert_same_rows(
        stored_df, collect_rows(feed.everything().filter("msg_offset != 1"))
    )


def test_every_message_is_accepted_or_quarantined_with_raw_bytes(
    spark, awkward_dir, tmp_path
):
    ingest.quarantine_bad_messages(spark, awkward_dir, str(tmp_path))
    accepted, rejected = (
        collect_rows(
            spark.read.parquet(f"{tmp_path}/{table}").select(*ENVELOPE_SCHEMA.names)
        )
        for table in ("accepted", "quarantine")
    )
    assert accepted and rejected
    assert_same_rows(
        accepted + rejected, collect_rows(MESSAGES.read(spark, awkward_dir))
    )


def test_start_offsets_are_fixed_on_first_run(feed):
    job = ingest.stream_from_start_offsets
    assert feed.run(
        job, sale(-1), sale(0), sale(-9), start=timestamp_at(0)
    ).collect() == [(0, 1, 2, 2)]
    remove_last_commit(feed.out)
    assert feed.run(job, sale(99), message(None), start=timestamp_at(50)).collect() == [
        (0, 1, 4, 3)
    ]


def test_idle_and_new_partitions_are_consumed_when_messages_arrive(feed):
    job = ingest.stream_from_start_offsets
    assert feed.run(job, sale(-9), start=timestamp_at(0)).collect() == []
    second_run_df = feed.run(
        job, sale(5), {**sale(6), "msg_partition": 1}, start=timestamp_at(0)
    )
    assert sorted(second_run_df.collect()) == [(0, 1, 1, 1), (1, 2, 1, 1)]
    third_run_df = feed.run(job, {**sale(7), "msg_partition": 1}, start=timestamp_at(0))
    assert sorted(third_run_df.collect()) == [(0, 1, 1, 1), (1, 2, 2, 2)]


def test_replayed_batch_is_logged_once(feed):
    feed.run(ingest.stream_progress_log, message(b"abc"), message(None))
    remove_last_commit(feed.out)
    progress_df = feed.run(
        ingest.stream_progress_log, message(b"de"), message(b"f", partition=1)
    )
    assert sorted(progress_df.collect()) == [(0, 0, 2, 3, 5, 2), (1, 3, 3, 1, 1, 1)]


def test_new_file_with_old_modification_time_is_read(spark, feed):
    feed.run(ingest.stream_progress_log, sale())
    feed.send(sale())
    os.utime(max(Path(feed.data_dir).rglob("part-*")), (0, 0))
    assert feed.run(ingest.stream_progress_log, sale()).first().message_count == 3


def test_late_sale_merges_two_sessions(feed):
    def send_and_get_session_sizes(*sales):
        sessions_df = feed.run(customers.stream_customer_sessions, *sales).orderBy(
            "session_start"
        )
        return [row.sale_count for row in sessions_df.collect()]

    assert send_and_get_session_sizes(sale(0), sale(3600), sale(5400.000001)) == [
        1,
        1,
        1,
    ]
    assert send_and_get_session_sizes(sale(1800)) == [3, 1]


def test_late_sale_triggers_alert_at_later_event_time(feed):
    def send_and_get_alerts(*sales):
        rows = feed.run(customers.stream_purchase_bursts, *sales).collect()
        return {
            row.alert_at.timestamp() - timestamp_at().timestamp(): row.sale_count
            for row in rows
        }

    assert send_and_get_alerts(sale(50), sale(70), sale(70), sale(90), sale(90.5)) == {
        90.5: 5
    }
    assert send_and_get_alerts(sale(30)) == {90: 5, 90.5: 5}
    assert send_and_get_alerts(sale(130)) == {90: 5, 90.5: 5, 130: 5}


def test_burst_state_stores_sales_with_same_timestamp_as_counts(spark, feed):
    burst = [message(payload(*["ann"] * 500), timestamp_at())] * 50
    feed.run(customers.stream_purchase_bursts, *burst)
    alerts_df = feed.run(customers.stream_purchase_bursts, *burst, sale(60), sale(61))
    assert [row.sale_count for row in alerts_df.orderBy("alert_at").collect()] == [
        50_000,
        50_001,
    ]

    state_df = spark.read.format("statestore").load(f"{feed.out}/checkpoint")
    assert state_df.selectExpr("max(length(to_json(value)))").first()[0] < 1000


def write_detail_history(feed, guest_rows: list[dict], others: int) -> None:
    """Seed the detail table with ``guest_rows`` for guest@x and ``others`` one-row customers."""
    rows = [{"email": "guest@x", **row} for row in guest_rows]
    rows += [
        {"email": f"{i}@x", "written_at": timestamp_at(days=-30)} for i in range(others)
    ]
    append_parquet_file(feed.data_dir, DETAILS, rows)


def send_and_count_velocity_flags(feed, *emails: str) -> Counter:
    """Send one sale per email at one timestamp; return cumulative velocity flags per customer."""
    sales_message = message(
        payload(*({"email": email} for email in emails)), timestamp_at()
    )
    flagged_df = feed.run(predictions.flag_unusual_sales, sales_message).filter(
        "unusual_pace"
    )
    return Counter(row.customer for row in flagged_df.collect())


def test_shared_account_velocity_limit_uses_own_baseline_and_hourly_share(feed):
    history = [
        {"state": "A", "city": f"{n}", "written_at": timestamp_at(days=-30 - n)}
        for n in range(30)
    ]
    write_detail_history(feed, history, others=270)
    assert send_and_count_velocity_flags(feed, *["guest@x"] * 5) == {}
    assert send_and_count_velocity_flags(feed, *["guest@x"] * 5) == {"guest@x": 10}
    remove_last_commit(feed.out)
    assert send_and_count_velocity_flags(feed, *(f"{i}@x" for i in range(41))) == {}
    assert send_and_count_velocity_flags(feed, "guest@x") == {"guest@x": 11}


@pytest.mark.parametrize("others", [0, 720])
def test_high_volume_account_is_flagged_only_above_twice_its_peak(spark, feed, others):
    write_detail_history(feed, [{"written_at": timestamp_at(days=-30)}] * 80, others)
    assert send_and_count_velocity_flags(feed, *["guest@x"] * 160) == {}
    assert send_and_count_velocity_flags(feed, "guest@x") == {"guest@x": 161}
    state_df = spark.read.format("statestore").load(f"{feed.out}/checkpoint")
    assert (
        state_df.count() == others + 4 and "array" not in state_df.schema.simpleString()
    )


@pytest.mark.parametrize(
    ("open_table", "start_stream", "takes_details"),
    [
        (alerts.burst_table, alerts.start_bursts, False),
        (alerts.flag_table, alerts.start_unusual_sales, True),
        (accounts.customer_mix_table, accounts.start_customer_mix, True),
    ],
)
def test_sale_arriving_days_late_updates_only_its_own_state_rows(
    spark, feed, sample_dir, open_table, start_stream, takes_details
):
    def send_and_consume(*minutes):
        body = payload({"username": "ann", "email": "ann@x"})
        feed.send(*(message(body, timestamp_at(minutes=minute)) for minute in minutes))
        messages_df = MESSAGES.stream(spark, feed.data_dir)
        query = start_stream(
            messages_df,
            *detail_args,
            table,
            f"{feed.out}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        )
        query.awaitTermination()
        return query.lastProgress

    table = open_table(spark, f"{feed.out}/table")
    detail_args = [DETAILS.read(spark, sample_dir)] * takes_details
    send_and_consume(*range(0, 20_000, 10))
    progress = send_and_consume(5)
    (state,) = progress.stateOperators
    assert (
        progress.numInputRows == 1
        and state.numRowsUpdated <= 3
        and state.numRowsTotal > 300
    )


def test_stream_created_on_small_input_spreads_large_batch_across_all_cores(
    spark, feed
):
    partition_counts = []
    num_cores = spark.sparkContext.defaultParallelism
    small_batch = [message(random.Random(seed).randbytes(7000)) for seed in range(100)]
    feed.send(*small_batch)
    messages_df = MESSAGES.stream(spark, feed.data_dir)
    for _ in range(4 * num_cores - 1):
        feed.send(*small_batch)

    def record_partition_count(batch_df, epoch_id):
        partition_counts.append(batch_df.rdd.getNumPartitions())

    start(
        messages_df, record_partition_count, str(feed.out), AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert partition_counts == [num_cores]


def test_refund_matches_late_arriving_purchase(feed):
    def send_and_get_matches(*sales):
        refunds_df = feed.run(customers.stream_match_refunds, *sales)
        return [row.purchase_offset for row in refunds_df.collect()]

    assert send_and_get_matches(
        sale(100, amount=-5.0), sale(100), sale(50, product="other")
    ) == [None]
    assert send_and_get_matches(sale(-(10**7))) == [3]
    assert send_and_get_matches(sale(99), sale(99), sale(98)) == [5]


def test_product_outside_top_n_retains_its_count(feed):
    top_product_sales = [sale(product=product) for product in "aabbccddee"]
    feed.run(
        totals.stream_trending_products,
        *top_product_sales,
        sale(product="z"),
        sale(product="z"),
    )
    trending_df = feed.run(totals.stream_trending_products, sale(product="z")).filter(
        "sales_rank = 1"
    )
    assert [row[2:] for row in trending_df.collect()] == [("z", 3)] * 4


@pytest.mark.parametrize(("max_delay", "first_hour"), [(None, 2), ("1 day", 1)])
def test_late_sale_is_dropped_only_when_max_delay_is_set(
    spark, feed, max_delay, first_hour
):
    table = hourly_sales_table(spark, f"{feed.out}/hours")
    for seconds in (0, 10**6, 0):
        feed.send(sale(seconds))
        messages_df = MESSAGES.stream(spark, feed.data_dir)
        query = start_hourly_sales(
            messages_df, table, f"{feed.out}/state", AVAILABLE_NOW_TRIGGER, max_delay
        )
        query.awaitTermination()
    hourly_rows = table.read().orderBy("window_start").collect()
    assert [row.sale_count for row in hourly_rows] == [first_hour, 1]


def test_heavy_hitter_sketch_has_bounded_size_and_error(spark, tmp_path):
    table = heavy_hitter_table(spark, str(tmp_path), max_error=0.05)
    rng, exact_counts = random.Random(5), Counter()
    for epoch_id in range(6):
        names = [f"rare {rng.randrange(300)}" for _ in range(150)] + ["steady"] * 40
        names += ["sudden"] * (250 if epoch_id == 4 else 0)
        exact_counts.update(names)
        rows = [(name, 1) for name in names] + [(None, len(names))]
        table.write(
            spark.createDataFrame(rows, "username string, sales long"), epoch_id
        )
        assert table.read().count() <= 21

    heavy_hitters = get_heavy_hitters(table.read(), min_share=0.1).collect()
    assert {row.username for row in heavy_hitters} == {"steady", "sudden"}
    for name, estimate, total_sales in heavy_hitters:
        assert total_sales == exact_counts.total()
        assert 0 < exact_counts[name] - estimate <= 0.05 * total_sales
