"""Small test corpora. All texts, labels and sites are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.tables import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Column names the operators use internally or in their output, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "digest name value copies stays node row label document _spare0 _SPARE1 count "
    "score kept ids weight host payload vector a.b back`tick"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        ),
    )


def assert_conflicting_columns_preserved(
    rows: DataFrame, replaced: Sequence[str] = ()
) -> None:
    first_row = rows.first()
    assert len({name.lower() for name in rows.columns}) == len(rows.columns)
    assert all(
        (first_row[name] == f"own {name}") != (name in replaced)
        for name in CONFLICTING_COLUMN_NAMES
    )


def write_corpus(
    folder: Path, clashing: bool = False, **rows: Iterable[Sequence]
) -> str:
    """Write all corpus tables as Parquet. Tables omitted from ``rows`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(StructType.fromDDL(schema), rows.get(name, []))
        for col_name in set(CONFLICTING_COLUMN_NAMES if clashing else ()) - set(
            table.column_names
        ):
            table = table.append_column(
                col_name, pa.array([f"own {col_name}"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build rows with nulls in every column, empty, blank and very long texts, ties, and duplicate rows and IDs."""
    long_text = random_text(1, 150_000)
    typical_text = random_text(2, 300)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É ß x 😀",
        "a\0b <|endoftext|>",
        long_text,
        long_text + " more",
        typical_text,
        typical_text,
    ]
    texts += [random_text(seed, 80) for seed in range(10, 30)]
    rows = [
        *enumerate(texts),
        (9, typical_text),
        (9, typical_text),
        (9, "another"),
        (None, typical_text),
        (None, None),
        (None, "alone"),
    ]
    nan = float("nan")
    vectors = [[0.5, 0.25], [0.5, 0.25], [-1.0, 0.001], [0.0, 0.0]]
    return {
        "documents": [
            (n, text, None, (None, "a", "b")[i % 3], None)
            for i, (n, text) in enumerate(rows)
        ],
        "labels": [(n, int(n > 5), int(n % 5 == 0)) for n in range(25)]
        + [(3, 1, 1), (4, None, None), (None, 1, 1)],
        "pages": [
            (n, (None, "http://a.example/x y", "nonsense")[i % 3], text)
            for i, (n, text) in enumerate(rows)
        ],
        "embeddings": [(25 * n, vectors[n % 4], None) for n in range(12)]
        + [
            (0, vectors[0], 1),
            (None, vectors[0], 1),
            (300, None, 1),
            (350, [nan, 1.0], 1),
            (400, [None, 1.0], 1),
        ]
        + [(450, [float("inf"), 1.0], 1)],
    }


def run_corpus_sql(sql: str, folder: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            columns = ", ".join(StructType.fromDDL(SCHEMAS[name]).names)
            conn.execute(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{folder}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))
