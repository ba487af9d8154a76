"""A recovery drill that injects worst-case failures while replaying a captured topic."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.keyed import sum_per_key
from tillstream.operators.messages import sales
from tillstream.operators.totals import COUNTRY_COUNT
from tillstream.sinks import Sink
from tillstream.sources.replay import ChunkedReplay
from tillstream.streaming.app import FileStores, SalesApp
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER

_INJECTED_FAILURE_MESSAGE = "planned stop of the recovery drill"


def crash_before_commit(app: SalesApp) -> None:
    """Run ``app`` and inject a failure between writing a batch and committing its checkpoint.

    Raises an error if there are no new sales to trigger the failure.
    """

    def fail_after_write(sink: Sink) -> Sink:
        def write(batch: DataFrame, epoch_id: int) -> None:
            sink(batch, epoch_id)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

        return write

    failing_sinks = {spec: fail_after_write(sink) for spec, sink in app.totals.items()}
    _, *downstream_queries = replace(
        app, detail=fail_after_write(app.detail), totals=failing_sinks
    ).start(AVAILABLE_NOW_TRIGGER)
    _expect_injected_failures(downstream_queries)


def crash_at_offset(app: SalesApp, offset: int) -> None:
    """Run the ingestion stream of ``app`` and inject a mid-batch failure at ``offset``."""
    failure_expr = F.when(
        F.col("msg_offset") == offset, F.raise_error(_INJECTED_FAILURE_MESSAGE)
    )
    messages = app.messages.withColumn(
        "msg_value", failure_expr.otherwise(F.col("msg_value"))
    )
    _expect_injected_failures(
        [replace(app, messages=messages).start_intake(AVAILABLE_NOW_TRIGGER)]
    )


def run_recovery_drill(
    captured: DataFrame, stores: FileStores, replay_dir: str
) -> None:
    """Populate new ``stores`` from a ``captured`` topic, injecting two crashes.

    The topic is replayed in three chunks. Ingestion fails while archiving a chunk that has sales,
    preferably the middle one. After a restart, the downstream queries fail between writing that
    chunk and committing it. Any remaining chunks arrive while the application is down.
    """
    replay = ChunkedReplay(captured, replay_dir, count=3)
    crash_chunk = next(
        (
            chunk
            for chunk in (2, 1, 3)
            if not sales(replay.waiting(chunk), []).isEmpty()
        ),
        0,
    )
    for chunk in (1, 2, 3):
        if chunk != crash_chunk:
            replay.deliver_next()
            continue
        if chunk > 1:
            stores.app(replay.stream()).run(AVAILABLE_NOW_TRIGGER)
        last_offset = replay.waiting(chunk).agg(F.max("msg_offset")).first()[0]
        replay.deliver_next()
        crash_at_offset(stores.app(replay.stream()), last_offset)
        crash_before_commit(stores.app(replay.stream()))
    stores.app(replay.stream()).run(AVAILABLE_NOW_TRIGGER)


def _expect_injected_failures(queries: Sequence[StreamingQuery]) -> None:
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    for failure in failures:
        if _INJECTED_FAILURE_MESSAGE not in str(failure):
            raise failure
    if len(failures) < len(queries):
        raise RuntimeError(
            "the drill proves nothing: a stream ended without its planned stop"
        )


def sales_by_country(stores: FileStores) -> DataFrame:
    """Return sale counts per country from the archive, the detail table and the country log."""
    counts = (
        stores.archive()
        .select("nationality", F.lit(1).alias("raw_rows"))
        .unionByName(
            stores.detail.read().select("nationality", F.lit(1).alias("detail_rows")),
            allowMissingColumns=True,
        )
        .unionByName(stores.logs[COUNTRY_COUNT].current(), allowMissingColumns=True)
    )
    return sum_per_key(counts, ["nationality"]).fillna(0)
