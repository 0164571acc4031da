"""Link texts at edit distance 1: one inserted, deleted or substituted code point.

Each text is split into a prefix and a suffix, skipping zero or one code point between them. Two
distinct texts are one edit apart if and only if they share a (prefix, suffix) pair, so grouping by
split finds all matches without pairwise comparisons.

Hashing every split would be quadratic in the text length n. Split positions are therefore first
grouped into blocks of about sqrt(n), keyed by the text outside the block. Only blocks whose key is
shared by multiple texts are expanded into individual splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.fingerprints import fingerprint
from backhaul.operators.components import build_star_edges
from backhaul.operators.skew import lookup
from backhaul.session import get_shuffle_partitions
from backhaul.sources.workspace import materialize


def find_one_edit_edges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return enough edges between ids to connect all distinct texts that are one edit apart."""
    # Each text explodes into many rows, so repartition even small inputs for full parallelism.
    df = df.select(id_col, F.col(text_col).alias("text"))
    df = df.repartition(get_shuffle_partitions(df.sparkSession), id_col)
    blocks = materialize(_build_blocks(df, id_col))
    shared_keys = (
        blocks.groupBy("outside").count().filter(F.col("count") > 1).select("outside")
    )

    block = F.col("inside")
    gap = F.col("gap")
    pos = F.col("at")
    split_key = fingerprint(
        "outside", pos, F.left(block, pos), F.substr(block, pos + gap + 1)
    )
    splits = (
        lookup(blocks, shared_keys, ["outside"], "left_semi")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(block) - gap)))
        .select(id_col, split_key.alias("cut"))
    )
    return build_star_edges(materialize(splits), "cut", id_col)


def _build_blocks(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per text, ``gap`` (0 or 1 skipped code points) and block of split positions."""
    text = F.col("text")
    gap = F.col("gap")
    n_kept = F.col("kept")
    start = F.col("first")
    block_size = F.ceil(F.sqrt(n_kept + 1)).cast("int")
    end = F.least(start + block_size - 1, n_kept) + gap
    block_key = fingerprint(n_kept, start, F.left(text, start), F.substr(text, end + 1))
    return (
        df.withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn("kept", F.length(text) - gap)
        .filter(n_kept >= 0)
        .withColumn("first", F.explode(F.sequence(F.lit(0), n_kept, block_size)))
        .select(
            id_col,
            gap,
            block_key.alias("outside"),
            F.substr(text, start + 1, end - start),
        )
        .toDF(id_col, "gap", "outside", "inside")
    )
