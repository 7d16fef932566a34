"""Small edge-case corpora and reference tokenizers for testing the operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ordermill.llm.queries import TOKENIZER_FILE
from ordermill.llm.tokenizer import vocabulary_path
from tests.support import create_df

DOCUMENT_COLUMNS = "doc_id long, text string, source string"

# Column names that collide with the operators' own columns or need special quoting.
CLASHING_NAMES = (
    "row position rank lane count key step slice stack node label identity digest file block head measures "
    "partition KEPT n_tokens shard offset verdict host _0 _metadata a.b `"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = ["th", "er", "on", "an", "ré", "ßu", "ing", "lo", "ka", "mi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Synthetic test data. The malformed and nonsensical entries are intentional.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's 'tis, we'll've 'll I'M don't ''s\n's x'",
    "two  spaces,   three \n\n lines\tand a tab  ",
    "no\u00a0break\u2003\u2003em \u3000 wide\u0085next\x1cfile",
    "naïve ÉCOLE İstanbul 東京 😀👩‍👩‍👧 e\u0301 ٣٤ ½",
    "nul\x00byte \x7f \ufeff \ufffd \U0010ffff",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext",
    "|>",
    "a" * 5000,
    "# | * <b> 100% & $5\n# | * <b> 100% & $5\n\n\n \n \n",
    random_text(0, 40_000),
]


def edge_case_documents() -> list[tuple]:
    """Return one row per edge-case text, plus rows with null IDs, duplicate IDs, duplicate texts and full duplicates."""
    rows = [(3 * i - 7, text, f"site{i % 3}") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (None, random_text(1, 70), "site0"),
        (None, None, None),
        (100, random_text(2, 70), None),
        (100, random_text(3, 70), "site1"),
        (2**62, random_text(3, 70), "site1"),
        (102, random_text(4, 70), "site2"),
        (102, random_text(4, 70), "site2"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCUMENT_COLUMNS).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_NAMES`, using the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(
    result: DataFrame, *replaced_columns: str
) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert all(
        row[name] == name
        for name in CLASHING_NAMES
        if name.lower() not in replaced_columns
    )
    assert all(row[name] != name for name in replaced_columns)


def assert_same_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@cache
def reference_tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
