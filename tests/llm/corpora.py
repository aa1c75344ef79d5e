"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import sys
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be do fu ga ki lo me nu pa ri so ta ve wo zé ñu öl".split()

# Names that the operators use for output and temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key score predicted component_id start length ids row kept spans tokens rank size "
    "shard slot one _place _slice toxic a.b key leaf digest tree node number runs decoded part"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  two   spaces,\n\n\n and we'll\u00a0 see:  x\u3000 y\u2009\nz\x85 !? ",
    "emoji 👩\u200d👩\u200d👧 and 中文字符, ΟΔΟΣ. e\u0301 \u0301x İstanbul ǅ ß",
    "nul \x00 and \x1c \x1f controls\x7f .",
    "before<|endoftext|>after <|endoftext|> end",
    "1234567890 3.14, x=y; 'quoted' don't ''ll",
    "a" * 1500,
]


def all_unicode_characters() -> str:
    """Return a string of all Unicode code points except surrogates."""
    return "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point >> 11 != 0x1B
    )


def class_boundary_texts() -> list[str]:
    """Return texts whose splits expose character class differences between regex engines.

    Covers characters newer than Python's Unicode database and those at class boundaries.
    """
    runs = regex.findall(
        r"\p{L}+|\p{N}+|\s+|[^\s\p{L}\p{N}]+", all_unicode_characters()
    )
    alphanumeric = regex.findall(r"[\p{L}\p{N}]", all_unicode_characters())
    newly_assigned = [
        char for char in alphanumeric if unicodedata.category(char) == "Cn"
    ]
    edge_chars = {
        *newly_assigned,
        *(run[0] for run in runs),
        *(run[-1] for run in runs),
    }
    return [f"{char}'s {char}a{char}1" for char in sorted(edge_chars)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words in which short words repeat often."""
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_edge_case_rows(
    rng: random.Random, num_typical: int = 30
) -> list[tuple[int | None, str | None]]:
    """Generate typical, edge-case and long texts, with null/negative IDs and duplicate IDs/rows."""
    texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(num_typical)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 30_000)]))
    rows += [(None, generate_text(rng, 50)), (None, None), (-3, generate_text(rng, 60))]
    rows += [rows[1], rows[1], (2, generate_text(rng, 70))]
    rng.shuffle(rows)
    return rows


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.coalesce(partitions))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that depends only on their values."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
