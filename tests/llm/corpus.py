"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripgauge.operators.summaries import from_records

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity _identity text_hash fingerprint component_id root stays copies rate rows count score "
    "block bit bitmaps spans matches word place bucket shingle window key copy origin shard host "
    "template blocks label filter hash best held_out domain quality _salt _salts a.b"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return from_records(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(f"my {name}").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, and non-ASCII."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "1234 ... !!"),
        (9005, "Één 😀 𝒜 no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}İstanbul \0 漢字"),
        (9006, prose(9006, 60_000)),
        (9007, "x" * 300_000),
        *[(9008, prose(9008, 30))] * 3,
        (9009, prose(1, 20)),
        (9009, prose(2, 20)),
        (None, prose(3, 20)),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, converting nested lists to tuples too."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.collect()))
