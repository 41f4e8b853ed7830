"""Small test corpora of synthetic text generated from syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from courtline.expected import load_expected_sql
from courtline.sources.scratch import materialize
from courtline.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = (
    "ba be bi do du fa ge hi jo ka le li mo nu pa re ri so ta te vu wa xe zo".split()
)

# Column names that collide with the operators' intermediate columns or need special handling.
CONFLICTING_COLUMNS = (
    *"doc variant input_0 words lines first band rank serial origin language limits section spans cut best".split(),
    *"repeated copy winner labels digest tile count Col a.b".split(),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object,
    num_words: int,
    syllables: Sequence[str] = SYLLABLES,
    per_line: int | None = None,
) -> str:
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = per_line or max(num_words, 1)
    return "\n".join(
        " ".join(tokens[start : start + step]) for start in range(0, num_words, step)
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, non-Latin scripts, a very long text, and duplicate ids and rows."""
    duplicate_row = (905, generate_text("twice", 90, per_line=30))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "İß ΣΊΣΥΦΟΣ 漢字 😀 x \x00 a\x1cb \u0085"),
        (904, generate_text("long", 60_000, per_line=25)),
        duplicate_row,
        duplicate_row,
        (906, generate_text("one", 70)),
        (906, generate_text("other", 70)),
        (None, generate_text("nameless", 70)),
        (None, None),
        (-(2**63), generate_text("lowest", 70)),
    ]


def create_multi_file_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Materialize rows across multiple files so that they are read by multiple tasks."""
    return materialize(
        create_small_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(3)
    )


def create_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows with optional language and source."""
    return create_multi_file_table(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols)]
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert (
        tuple(result.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).first())
        == CONFLICTING_COLUMNS
    )


def run_reference_sql(data_dir: str, query_name: str, table_name: str) -> pa.Table:
    path = Path(data_dir) / f"{table_name}.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        return connection.sql(load_expected_sql(query_name)).to_arrow_table()


def uses_python_workers(result: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InPandas|InArrow",
            result._jdf.queryExecution().executedPlan().toString(),
        )
    )
