"""Small synthetic test documents. All texts, names, addresses and numbers are fictitious."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_STOP_WORDS = "the of and to in is that with for on".split()
_SYLLABLES = "ba co di fu ga he ki lo mu na pe ri so tu va wé zü".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Two WORDS",
    "no break spaces\u0085are letters here",
    "naïve Ünïcode İstanbul ẞ 日本語 🙂🙂 é",
    "nul\x00inside and a bell\x07",
    "a a a a a a a a a a",
    "line\r\nline\r\nline\nline",
)


def generate_prose(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate clean-looking text that shares no long substring with other seeds' output."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    word_counts = (
        min(words_per_line, n_words - offset)
        for offset in range(0, n_words, words_per_line)
    )
    return "\n".join(
        " ".join(generate_word() for _ in range(count)) + "." for count in word_counts
    )


def to_cyrillic(text: str) -> str:
    """Map lowercase ASCII letters to Cyrillic so that no word matches a known stop word."""
    return text.translate({ord("a") + i: 0x430 + i for i in range(26)})


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def make_enumerated_texts_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_texts_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema from ``(doc_id, text, source)`` rows."""
    document_rows = [
        (doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows
    ]
    return create_local_df(spark, document_rows, DOCUMENT_SCHEMA).repartition(3)


def with_extra_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add columns set to their own names, to test collisions with an operator's temp columns."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def extra_columns_unchanged(rows: Iterable, column_names: Iterable[str]) -> bool:
    return all(row[name] == name for row in rows for name in column_names)
