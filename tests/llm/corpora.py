"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b anchor block copies count digest document draw first_id group guess identity ids judged "
    "kept key label leaf length lines payload rank shared size spans start tokens with.dot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n\n",
    "one",
    "12 34",
    "a\x00b    c 😀 İß",
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame of null-padded rows, plus columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, duplicate or delete words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [random_text(rng, 1)], [words[i]] * 2, ["the"]]
        )
    return " ".join(words)


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
