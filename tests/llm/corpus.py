"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.llm import queries

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "Score row key cell bits range shard slot weight words length ids place lane _0 a.b`c".split()

SYLLABLES = {
    "en": "th he in er an ing wh ou",
    "de": "sch ei ung ch keit ä ß zu",
    "fr": "eau é ment oi è aux que ç",
    "es": "ción ñ ado ll os rr í ue",
}


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build nulls, blanks, duplicate rows and ids, Unicode text and a text longer than a batch."""
    texts = [None, "", " \n\t", "?!", "a", "\0", "İǅ \U0001f4e6 漢字 é", "x" * 5000]
    rows = [
        *enumerate(texts),
        (-7, generate_text(0, 120_000)),
        (2**63 - 1, generate_text(1, 30)),
    ]
    return (
        rows
        + [(None, generate_text(2, 30)), (None, None), (20, generate_text(3, 30))] * 2
        + [(20, generate_text(4, 30))]
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string")
    return docs.select(
        "*",
        *[
            F.nullif(F.col("doc_id") % 3, F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ],
    )


def assert_matches_reference_sql(query, spark: SparkSession, data_dir: str) -> None:
    statement = Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )
