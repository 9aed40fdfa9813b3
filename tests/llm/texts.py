"""Helpers for building small text DataFrames. All texts are synthetic test data."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.runtime import create_small_df

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row score evidence ids n_tokens text_hash bits fingerprint component_id leaks contaminated entities "
    "dropped lines leaf seq scope id vector cell part _input0 _key _salt"
).split()


def make_text(seed: int, n_words: int = 60) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    syllables = "ba ke di mo lu ran tes vin or pé sch ung".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns that expose column name collisions."""
    df = create_small_df(spark, rows, StructType.fromDDL(schema))
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


LONG_TEXT = "\n".join(make_text(seed, 500) for seed in range(1000, 1080))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "word"),
    (None, make_text(1)),
    (5, make_text(2)),
    (5, make_text(2)),
    (6, make_text(3)),
    (6, make_text(4)),
    (7, LONG_TEXT),
    (
        8,
        "Ünḯcode 漢字 🙂\x00 İstanbul J̌ ΟΔΟΣ x y <|endoftext|> It's 3.14, isn't it?!... A.B",
    ),
    (-9, "a" * 3000),
]
