"""Small, deterministic extracts of the snapshot: the preview and the CSV sample."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.operators.ranking import take_sorted_rows
from backhaul.operators.snapshot import with_snake_case_names
from backhaul.plans.publishing.snapshot import publish_lines, read_snapshot
from backhaul.sources.formats import read_csv, write_files
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import new_scratch_path

PREVIEW_ROWS = 20
SAMPLE_ROWS = 100


def preview(snapshot: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the snapshot's first ``n`` rows, using a per-partition top-N to avoid a full sort."""
    return take_sorted_rows(snapshot, n)


def export_sample(snapshot: DataFrame, path: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """Write the snapshot's first ``n`` rows as one CSV file with a header, and read it back."""
    write_files(take_sorted_rows(snapshot, n), path, "csv")
    return read_csv(snapshot.sparkSession, path, snapshot.schema, multiline=True)


def preview_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot from the full feeds and return its first 20 rows."""
    output_dir = output_dir or new_scratch_path(spark, "preview")
    publish_lines(*read_feeds(spark, data_dir), output_dir, table=None)
    return with_snake_case_names(
        preview(read_snapshot(spark, output_dir, missing_ok=True))
    )
