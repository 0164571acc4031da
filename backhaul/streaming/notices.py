"""Deduplication of at-least-once storage notifications into exactly one trigger per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from backhaul.operators.listing import OBJECT_KEY, get_latest_objects
from backhaul.operators.skew import lookup
from backhaul.sources.tables import read_table, stream_table
from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.first_sight import append_distinct
from backhaul.streaming.runner import await_termination

EVENT_KEY = ("notice_id", *OBJECT_KEY, "event_at")
TRIGGERS_TABLE = "triggers"


def get_trigger_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the triggers table, which has one row per event."""
    return IncrementalTable(spark, output_dir, TRIGGERS_TABLE)


def start_triggers(
    notices_df: DataFrame,
    files_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct event once, enriched with its file id and feed if the file is listed.

    The listing is joined outside the streaming plan, where a hot key's rows can be split up.
    """

    def enrich_events(events_df: DataFrame) -> DataFrame:
        matched_files_df = lookup(
            files_df, events_df.select(*OBJECT_KEY).distinct(), OBJECT_KEY, "left_semi"
        )
        objects_df = get_latest_objects(matched_files_df).select(
            *OBJECT_KEY, "file_id", "feed"
        )
        return lookup(events_df, objects_df, OBJECT_KEY)

    return append_distinct(
        notices_df.select(*EVENT_KEY), output_dir, TRIGGERS_TABLE, every, enrich_events
    )


def stream_dedupe_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one trigger per storage event, regardless of duplicate or late delivery."""
    output_dir = output_dir or new_scratch_path(spark, "triggers")
    notices_df = stream_table(spark, data_dir, "arrival_notices")
    await_termination(
        start_triggers(
            notices_df, read_table(spark, data_dir, "feed_files"), output_dir
        )
    )
    return get_trigger_table(spark, output_dir).read()
