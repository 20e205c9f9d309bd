"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clickloom.runtime import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi zo ré ün".split()
# Names that the operators use for their internal columns.
INTERNAL_COLUMN_NAMES = (
    "key",
    "Words",
    "rare_words",
    "found",
    "noise",
    "result",
    "lane",
    "supply",
    "middle",
    "row",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from local rows with the given number of partitions."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(partitions)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of document IDs and texts."""
    return create_partitioned_df(spark, rows, "doc_id bigint, text string", partitions)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, one-word and very long texts, duplicate rows and IDs, and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "Ünïcode😀\0"),
        (904, generate_text(904, 120_000)),
        (905, "z" * 70_000),
        (906, generate_text(906, 90)),
        (906, generate_text(906, 90)),
        (907, generate_text(907, 90)),
        (907, generate_text(908, 90)),
        (None, generate_text(909, 90)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the sentinel value 'mine' for each internal column name and each of ``extra_names``."""
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)],
    )


def preserves_input_columns(rows: Iterable) -> bool:
    """Check that collected rows retain the ``with_conflicting_columns`` sentinel under every internal column name."""
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def read_sample_rows(folder: str, name: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether evaluating ``df`` would start Python workers on the executors."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
