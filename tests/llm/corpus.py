"""Small test corpora. All texts are synthetic and their words have no meaning."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\nsame line\nsame line\r\n\n \n \nsame line",
    "no break space \x85 \x1c nul\x00byte ÉCOLE İß 漢字 🙂🙂 it's 'tis ''ll 12²",
    "#*$%&|<> a#b",
    "ha " * 40,
    "x" * 300,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "statistics",
        "Statistics_",
        "score",
        "kept",
        "rule",
        "repeats",
        "found",
        "fingerprint",
    ),
    *(
        "text_hash",
        "place",
        "leaks",
        "leaking_row",
        "winner",
        "host",
        "count",
        "row",
        "word",
    ),
    *(
        "n_tokens",
        "tokenizer",
        "start",
        "group",
        "high",
        "quality",
        "audit",
        "shard",
        "a.b",
    ),
    *("text_key", "base", "bytes"),
)


def prose(seed: int, words: int) -> str:
    """Generate lines of random words."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "nu",
        "pe",
        "ra",
        "si",
        "to",
        "vé",
        "zu",
        "ban",
        "dor",
    )
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in random_words).rstrip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by adding symbols, uppercasing or adding numbers."""
    text = prose(seed, words)
    return (text.replace(" ", "### "), text.upper(), text.replace(" ", f" {seed}7 "))[
        seed % 3
    ]


def make_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    """Return (id, text, quality label) tuples, a quarter of which are low quality."""
    return [
        (
            doc_id,
            (prose if doc_id % 4 else junk)(doc_id, 30 + doc_id % 50),
            int(doc_id % 4 > 0),
        )
        for doc_id in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with several partitions. Omitted columns are null."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as row tuples, without Spark."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
