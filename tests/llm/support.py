"""Synthetic test documents and pure-Python reference implementations of logic shared by several operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic edge cases: null or empty text, no words, unusual whitespace, non-Latin scripts and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "  two words ",
    "a b c\x1cd\x85e f",
    "ÉCOLE École école İstanbul STRASSE straße",
    "日本語のテキスト、空白なし。",
    "🙂 a 🙂🙂 b 𝔘𝔫𝔦 é ́x",
    "12345 67.8 !!! \x00",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc words lines failures kept policy flips edit node leader count wins rank place lot row_no range_no "
    "parts matches spans score ids fingerprint bucket stratum point metadata"
).split()


def documents(
    spark: SparkSession, rows: Iterable, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, or from plain texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in `range(num_nodes)` with the smallest node in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|MapInArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
