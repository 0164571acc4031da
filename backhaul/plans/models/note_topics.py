"""Topic modeling for customers' return reasons.

Most returns use one of a few common phrases, each of which is its own topic. The rest are
free-text notes, which are clustered into themes. Notes are deduplicated first, so that one note
pasted a million times does not become a theme by itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, RETURNS
from backhaul.frames import union_all
from backhaul.functions.text import blank_to_null, fold_spelling
from backhaul.operators.skew import salted_lookup
from backhaul.operators.themes import find_themes
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

# Number of clusters used to find the large themes. Any number of smaller ones may also be found.
NUM_THEMES = 8

# A common phrase covers at least this share and count of the returns, so there are at most 1,000
# phrases. Text within a small edit distance, one edit per four characters, is treated as a typo.
MIN_PHRASE_SHARE = 0.001
MIN_PHRASE_ROWS = 5
CHARACTERS_PER_TYPO = 4
MAX_TYPOS = 3


def fit_topics(return_lines: DataFrame, n_themes: int = NUM_THEMES) -> DataFrame:
    """Return the ``topic`` and ``topic_kind`` (phrase or theme) of each distinct ``spelling``.

    Notes that match no theme are omitted.
    """
    spellings = materialize(
        return_lines.groupBy("return_reason")
        .count()
        .groupBy(fold_spelling("return_reason").alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
    ).dropna()
    min_rows = F.greatest(F.sum("n_rows") * MIN_PHRASE_SHARE, F.lit(MIN_PHRASE_ROWS))
    frequent_spellings = spellings.filter(
        F.col("n_rows") >= spellings.agg(min_rows).scalar()
    )
    phrases = [
        row.spelling
        for row in frequent_spellings.orderBy(F.desc("n_rows"), "spelling").collect()
    ]

    phrase_matches = materialize(
        spellings.select("spelling", _fuzzy_match_phrase(phrases).alias("topic"))
    )
    themes = find_themes(
        phrase_matches.filter(F.col("topic").isNull()), "spelling", n_themes
    )
    topics_with_kind = ((phrase_matches.dropna(), "phrase"), (themes, "theme"))
    return union_all(
        [df.withColumn("topic_kind", F.lit(kind)) for df, kind in topics_with_kind]
    )


def assign_topics(return_lines: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign a topic to each return line. Unmatched lines get the kind ``blank`` or ``other``."""
    fallback = F.when(F.col("spelling").isNull(), "blank").otherwise("other")
    normalized_lines = return_lines.withColumn(
        "spelling", fold_spelling("return_reason")
    )
    return salted_lookup(normalized_lines, topics, ["spelling"]).select(
        *LINE_KEY,
        blank_to_null("order_id").alias("order_id"),
        blank_to_null("return_reason").alias("return_reason"),
        F.coalesce("topic_kind", fallback).alias("topic_kind"),
        F.coalesce("topic", F.format_string("(%s)", fallback)).alias("topic"),
    )


def return_note_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_themes: int = NUM_THEMES,
) -> DataFrame:
    """Fit and store the topics of free-text return reasons, then assign one to each return."""
    returns = read_table(spark, data_dir, RETURNS.table)
    store = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "topics"), "reason_topics"
    )
    return assign_topics(returns, store.replace(fit_topics(returns, n_themes)))


def _fuzzy_match_phrase(phrases: list[str]) -> Column:
    """Return the first phrase within the allowed edit distance of ``spelling``, or null."""

    def is_fuzzy_match(phrase: Column) -> Column:
        max_distance = F.least(
            (F.length(phrase) / CHARACTERS_PER_TYPO).cast("int"), F.lit(MAX_TYPOS)
        )
        return (
            F.call_function("levenshtein", F.col("spelling"), phrase, max_distance) >= 0
        )

    within_max_length = (
        F.length("spelling") <= max(map(len, phrases), default=0) + MAX_TYPOS
    )
    return F.when(
        within_max_length,
        F.get(F.filter(F.lit(phrases).cast("array<string>"), is_fuzzy_match), 0),
    )
