"""Helpers for building small test corpora. All text is synthetic: random syllables formatted as prose."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.llm.texts import TextBlock
from emberline.sources.tables import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "ve", "nor", "di", "é", "pa", "shi")

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "content",
    "range",
    "run",
    "place",
    "draw",
    "node",
    "counts",
    "fields",
    "number",
    "a.`b",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, lines: int = 5) -> str:
    def random_sentence() -> str:
        return " ".join(words(rng, rng.randint(6, 12))).capitalize() + "."

    return "\n".join(f"{random_sentence()} {random_sentence()}" for _ in range(lines))


def random_low_quality_text(rng: random.Random, variant: int) -> str:
    """Return random prose corrupted with menu separators, all caps and exclamation marks, or digits."""
    text = random_prose(rng)
    return (
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        text.replace("a", "047"),
    )[variant % 3]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) rows."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def make_text_block(*texts: str) -> TextBlock:
    return TextBlock.from_arrow(pa.array(texts, pa.string()))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add extra columns whose names collide with an operator's internal and output columns."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_extra_columns_preserved(result: pa.Table) -> None:
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    assert all(
        set(result[name].to_pylist()) == {"extra"} for name in INTERNAL_COLUMN_NAMES
    )


def write_corpus(
    output_dir: Path, docs: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write documents (doc_id, text, source) and labels (doc_id, quality, toxic) as Parquet; return the directory."""
    schemas = {
        "documents": pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
        ),
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
        ),
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for (name, schema), rows in zip(schemas.items(), (docs, labels)):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def column_by_id(tables: str, table_name: str, column: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{tables}/{table_name}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def run_sql(query: str, tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')"
        )
        return pa.table(connection.sql(query))
