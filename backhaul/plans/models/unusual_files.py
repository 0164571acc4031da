"""Anomaly detection for delivered feed files.

Each file is summarized by a few metrics, and a feed's baseline is their median and spread across
its files. Both are derived from quartiles, so the baseline is robust to outliers.

Normal files vary too much in length for that to reveal truncation. It is instead detected from an
incomplete last line, or from content that is a prefix of the previously sent file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import Feed, union_feeds
from backhaul.functions.dates import extract_date, parse_date
from backhaul.functions.fingerprints import multiset_fingerprint
from backhaul.functions.text import blank_to_null, is_blank
from backhaul.operators.listing import filter_deliveries
from backhaul.operators.skew import fan_out
from backhaul.operators.validation import missing_fields
from backhaul.plans.arrivals.resends import find_reuploads
from backhaul.sources.tables import read_feeds, read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

# A metric is anomalous at this many standard deviations from its feed's median.
ANOMALY_THRESHOLD = 4.0

# Matches a date that is truncated before its last digit.
_TRUNCATED_DATE_PATTERN = (
    r"\A(?:[0-9]{1,4}|[0-9]{4}-[0-9]{0,2}|[0-9]{4}-[0-9]{2}-[0-3]?)\z"
)
_MAX_BLANK_DATE_SHARE = 0.1

# A date is plausible if it is on its file's landing date or up to this many days earlier.
_MAX_PLAUSIBLE_AGE_DAYS = 60
# Without a minimum spread, a feed of identical files would flag the slightest difference.
_MIN_SPREAD = 0.05
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def compute_file_metrics(
    files: DataFrame, order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Return each delivery with its ``n_rows``, ``defects`` and ``measures`` (name, value, noise).

    The noise is the expected sampling error for a file of that size, so that one bad line out of
    two is penalized less than five hundred out of a thousand.
    """
    n_rows = F.col("n_rows")

    def build_metric(name: str, value: Column, noise: Column) -> Column:
        return F.struct(
            F.lit(name).alias("measure"), value.alias("value"), noise.alias("noise")
        )

    line_stats = materialize(
        union_feeds(order_lines, return_lines, _aggregate_line_stats)
    )
    # After the arcsine transform, a proportion's standard error depends only on the row count.
    standard_error = 0.5 / F.sqrt(n_rows)
    error_metrics = [
        build_metric(name, F.asin(F.sqrt(F.col("faults")[name])), standard_error)
        for name in line_stats.schema["faults"].dataType.names
    ]
    metrics = F.array(
        build_metric("row_count", F.ln(n_rows), F.lit(0.0)),
        build_metric(
            "size_against_content",
            F.ln(F.col("size_bytes") / F.col("text_bytes")),
            standard_error,
        ),
        *error_metrics,
    )
    defects = F.array(
        F.when(n_rows.isNull(), "no_rows"),
        F.when(F.col("ends_mid_line"), "ends_mid_line"),
        F.when(F.col("previous_file_id").isNotNull(), "cut_copy_of_previous_file"),
    )
    return (
        filter_deliveries(files)
        .join(line_stats, ["feed", "file_id"], "left")
        .join(
            _find_truncated_copies(files, line_stats, order_lines, return_lines),
            ["feed", "file_id"],
            "left",
        )
        .withColumns(
            {
                "measures": F.when(n_rows > 0, metrics),
                "defects": F.array_compact(defects),
            }
        )
        .select(
            "file_id",
            "feed",
            "object_key",
            "size_bytes",
            "n_rows",
            "measures",
            "defects",
        )
        .fillna({"n_rows": 0})
    )


def fit_baselines(file_metrics: DataFrame) -> DataFrame:
    """Compute the ``median`` and ``spread`` of each metric per feed."""
    q1, median, q3 = (
        F.percentile_approx("value", [0.25, 0.5, 0.75])[i] for i in range(3)
    )
    spread = F.greatest((q3 - q1) / _STANDARD_NORMAL_IQR, F.lit(_MIN_SPREAD))
    return (
        file_metrics.select("feed", F.inline("measures"))
        .groupBy("feed", "measure")
        .agg(median.alias("median"), spread.alias("spread"))
    )


def score_files(
    file_metrics: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score files, including unseen ones, against the baselines.

    ``reasons`` lists defects and anomalous metrics. ``anomaly_score`` is a file's largest absolute
    z-score, with each defect scored as ``threshold``.
    """
    # Two rows of a few metrics each, so this is safe to broadcast.
    entry = F.struct("measure", F.struct("median", "spread"))
    baselines_by_feed = baselines.groupBy("feed").agg(
        F.map_from_entries(F.collect_list(entry)).alias("norms")
    )

    def score_metric(metric: Column) -> Column:
        baseline = F.col("norms")[metric["measure"]]
        z = (metric["value"] - baseline["median"]) / F.hypot(
            baseline["spread"], metric["noise"]
        )
        reason = F.concat(metric["measure"], F.when(z > 0, "_high").otherwise("_low"))
        return F.struct(F.abs(z).alias("score"), reason.alias("reason"))

    def score_defect(defect: Column) -> Column:
        return F.struct(F.lit(threshold).alias("score"), defect.alias("reason"))

    metric_deviations = F.coalesce(F.transform("measures", score_metric), F.array())
    deviations = F.sort_array(
        F.concat(metric_deviations, F.transform("defects", score_defect)), False
    )
    anomalies = F.filter(
        "deviations", lambda deviation: deviation["score"] >= threshold
    )
    return (
        file_metrics.join(F.broadcast(baselines_by_feed), "feed", "left")
        .withColumn("deviations", deviations)
        .withColumn("anomaly_score", F.col("deviations")[0]["score"])
        .withColumn("is_unusual", F.array_size(anomalies) > 0)
        .withColumn("reasons", blank_to_null(F.array_join(anomalies["reason"], ",")))
        .select(
            *file_metrics.drop("measures", "defects").columns,
            "anomaly_score",
            "is_unusual",
            "reasons",
        )
    )


def flag_unusual_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store each feed's baselines, then flag truncated or anomalous files."""
    files = read_table(spark, data_dir, "feed_files")
    file_metrics = materialize(
        compute_file_metrics(files, *read_feeds(spark, data_dir))
    )
    store = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "file-norms"), "file_norms"
    )
    return score_files(file_metrics, store.replace(fit_baselines(file_metrics)))


def _find_truncated_copies(
    files: DataFrame,
    line_stats: DataFrame,
    order_lines: DataFrame,
    return_lines: DataFrame,
) -> DataFrame:
    """Find files shorter than their batch's previous file that match it before their last line."""
    last_lines = line_stats.select("feed", "file_id", "last_line")
    candidate_pairs = materialize(
        find_reuploads(files)
        .join(last_lines, "file_id")
        .join(
            last_lines.toDF("feed", "previous_file_id", "previous_end"),
            ["feed", "previous_file_id"],
        )
        .filter(F.col("last_line") < F.col("previous_end"))
        .withColumn("pair", F.struct("file_id", "previous_file_id"))
        .withColumn("file_id", F.explode(F.array("file_id", "previous_file_id")))
    )

    def find_prefix_matches(lines: DataFrame, feed: Feed) -> DataFrame:
        fields = [F.coalesce(name, F.lit("")) for name in feed.columns]
        return (
            fan_out(
                lines, candidate_pairs.filter(F.col("feed") == feed.name), "file_id"
            )
            .filter(F.col("line_no") < F.col("last_line"))
            .groupBy("pair", "file_id")
            .agg(multiset_fingerprint("line_no", *fields).alias("beginning"))
            .groupBy("pair", "beginning")
            .count()
            .filter(F.col("count") == 2)
            .select("pair.*")
        )

    return union_feeds(order_lines, return_lines, find_prefix_matches)


def _aggregate_line_stats(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute each file's row count, size in bytes as CSV, and rate of each data quality error."""
    n_rows = F.count("*")
    order_id = blank_to_null("order_id")
    age = F.datediff(extract_date("landed_at"), "day")
    line_span = (
        F.max("line_no").cast("double") - F.least(F.min("line_no"), F.lit(1)) + 1
    )
    n_duplicates = F.greatest(
        F.count(order_id) - F.approx_count_distinct(order_id), F.lit(0)
    )
    error_rates = {
        "missing_lines": F.greatest(1 - n_rows / line_span, F.lit(0.0)),
        "blank_values": F.count(missing_fields(feed.columns)) / n_rows,
        "unreadable_dates": (F.count_if(~is_blank(feed.date_column)) - F.count("day"))
        / n_rows,
        "implausible_dates": F.count_if(~age.between(0, _MAX_PLAUSIBLE_AGE_DAYS))
        / n_rows,
        "repeated_ids": n_duplicates / n_rows,
    }
    line_bytes = sum(F.zeroifnull(F.octet_length(name)) + 1 for name in feed.columns)
    header_bytes = len(",".join(feed.headers.values())) + 1
    # The date is the last field. A blank final date implies truncation only if few others are blank.
    last_date = F.max_by(feed.date_column, "line_no")
    n_other_blanks = F.count_if(is_blank(feed.date_column)) - 1
    is_blank_from_truncation = is_blank(last_date) & (
        n_other_blanks <= _MAX_BLANK_DATE_SHARE * n_rows
    )
    return (
        lines.withColumn("day", parse_date(feed.date_column))
        .groupBy("file_id")
        .agg(
            n_rows.alias("n_rows"),
            F.max("line_no").alias("last_line"),
            (last_date.rlike(_TRUNCATED_DATE_PATTERN) | is_blank_from_truncation).alias(
                "ends_mid_line"
            ),
            (F.sum(line_bytes) + header_bytes).alias("text_bytes"),
            F.struct(*[rate.alias(name) for name, rate in error_rates.items()]).alias(
                "faults"
            ),
        )
    )
