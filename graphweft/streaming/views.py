"""Streaming jobs over view events and hide/show commands."""

from pyspark.sql import DataFrame

from graphweft.functions.calendar import week_start
from graphweft.jobs.view_graph import STATUS_SCHEMA, GraphStore, open_quarantine_table
from graphweft.operators.views import events
from graphweft.operators.views.events import OBJECT_KEY, VIEW_KEY
from graphweft.plans.frames import aggregate, union_all
from graphweft.plans.scratch import materialize_in_session
from graphweft.sources.stored import KeyedTable
from graphweft.streaming.primer import StateBackfillSource
from graphweft.streaming.runner import (
    DEFAULT_TRIGGER_SECONDS,
    StreamJob,
    batch_token,
    start_query,
)
from graphweft.streaming.state import with_rocksdb_state_store

_WEEK_KEY = [*OBJECT_KEY, "week_start"]
_COUNT_SCHEMA = (
    "object_label STRING, object_id BIGINT, week_start DATE, n_viewers BIGINT"
)
_MICROS_PER_SECOND = 1_000_000


def ingest_views(
    view_events: DataFrame,
    store_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
) -> StreamJob:
    """Merge views into a stored graph, however late they arrive; invalid events go to the side output.

    Views are deduplicated against RocksDB state, so micro-batches need not scan the stored views. Views
    added by other writers are backfilled into that state once. State is never evicted: after deleting
    views from the store, restart with a new checkpoint.
    """
    spark = view_events.sparkSession
    store = GraphStore(spark, store_path)
    backfill = StateBackfillSource(store, f"{checkpoint}/primer")
    backfill.catch_up()
    deduplicated_df = union_all(
        backfill.stream().selectExpr(*VIEW_KEY, "true AS is_stored"),
        events.valid_views(view_events).selectExpr(*VIEW_KEY, "false AS is_stored"),
    ).dropDuplicates(VIEW_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = batch_token(batch_df, batch_id)
        df = materialize_in_session(batch_df, spark)
        backfill.catch_up()
        store.ingest(
            df.where("NOT is_stored"),
            df.where("reason IS NOT NULL"),
            token,
            backfill.unknown_since,
        )
        backfill.acknowledge(df.where("is_stored"))

    combined_df = with_rocksdb_state_store(
        union_all(deduplicated_df, events.invalid_views(view_events), pad=True)
    )
    query = start_query(combined_df, process_batch, checkpoint, interval)
    return StreamJob([query], lambda: store.read().views, store.rejected_views.read)


def track_status(
    commands: DataFrame,
    store_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
) -> StreamJob:
    """Maintain the latest hide or show command per object; invalid commands go to the side output."""
    spark = commands.sparkSession
    status_table = KeyedTable(
        spark, f"{store_path}/object_status", STATUS_SCHEMA, OBJECT_KEY
    )
    quarantine_table = open_quarantine_table(
        spark, f"{store_path}/rejected_commands", "object_commands"
    )
    queries = [
        start_query(
            events.latest_status(events.valid_commands(commands)),
            lambda updates_df, _: status_table.upsert(updates_df),
            f"{checkpoint}/object_status",
            interval,
            "update",
        ),
        start_query(
            events.invalid_commands(commands),
            lambda batch_df, batch_id: quarantine_table.append(
                batch_df, batch_token(batch_df, batch_id)
            ),
            f"{checkpoint}/rejected_commands",
            interval,
        ),
    ]
    return StreamJob(queries, status_table.read, quarantine_table.read)


def count_weekly_viewers(
    view_events: DataFrame,
    store_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
    max_delay_hours: float = 48,
) -> StreamJob:
    """Maintain weekly distinct viewer counts per object; late and invalid events go to the side output.

    Lateness is based on each event's own `received_at` rather than a watermark, so a client whose clock
    runs ahead cannot cause other events to be dropped. A week therefore closes `max_delay_hours` after it
    ends. Viewers and counts are held in RocksDB state, so each micro-batch looks up only its own keys
    and does not read the stored table.
    """
    spark = view_events.sparkSession
    counts_table = KeyedTable(
        spark, f"{store_path}/counts", _COUNT_SCHEMA, _WEEK_KEY, ["week_start"]
    )
    quarantine_table = open_quarantine_table(
        spark, f"{store_path}/rejected_views", "view_events"
    )
    max_delay_micros = int(max_delay_hours * 3600 * _MICROS_PER_SECOND)
    is_late = f"unix_micros(received_at) - try_multiply(view_ts, {_MICROS_PER_SECOND}) > {max_delay_micros}"

    views_df = events.valid_views(view_events).withColumn(
        "week_start", week_start("view_date")
    )
    viewers_df = (
        views_df.where(f"NOT ({is_late})")
        .select("week_start", *OBJECT_KEY, "user_id")
        .dropDuplicates()
    )
    late_df = views_df.where(is_late).selectExpr(
        *view_events.columns, "'late' AS reason"
    )
    queries = [
        start_query(
            with_rocksdb_state_store(
                aggregate(viewers_df, _WEEK_KEY, "count(*) AS n_viewers")
            ),
            lambda updates_df, _: counts_table.upsert(updates_df),
            f"{checkpoint}/counts",
            interval,
            "update",
        ),
        start_query(
            union_all(events.invalid_views(view_events), late_df),
            lambda batch_df, batch_id: quarantine_table.append(
                batch_df, batch_token(batch_df, batch_id)
            ),
            f"{checkpoint}/rejected_views",
            interval,
        ),
    ]
    return StreamJob(queries, counts_table.read, quarantine_table.read)
