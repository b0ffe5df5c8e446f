"""Small synthetic corpora for tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort import plain_sql
from tests.support import assert_same_rows, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Extra column names chosen to collide with the operators' internal columns.
CONFLICTING_COLUMNS = """doc version row start rank count hash digest alone kept node component size tokens
    length prefix word bits ids score verdict cut sketch identity draw with.dot""".split()

SYLLABLES = {
    "de": "sch ung keit ein ber ach zu pf ü ge tz".split(),
    "en": "th ing ed wh ly er on an ble sh ea".split(),
    "es": "ción ll rr ado ez os ñ ga ue í co".split(),
    "fr": "eau é è oi eux ment ç elle ai tre ou".split(),
}


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.getrandbits(40):x}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    return with_conflicting_columns(
        make_dataframe(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)
    )


def make_duplicate_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Generate a corpus for deduplication tests.

    Includes exact and near duplicates, shared passages of varying length, repetitive text, and
    null, blank or very short documents.
    """
    rng = Random(seed)
    originals = [
        generate_text(rng, rng.randint(1, 200), rng.choice(["en", "fr"]))
        for _ in range(25)
    ]
    texts = [*originals, None, "", " \t\n", "word", originals[0], originals[0]]
    texts += [
        replace_random_words(rng, text, 2)
        for text in originals
        if text.count(" ") > 100
    ]
    passage = generate_text(rng, 60).split()
    for length in range(8, 60):
        start = rng.randint(0, 60 - length)
        parts = (
            generate_text(rng, length % 22),
            *passage[start : start + length],
            generate_text(rng, length % 3),
        )
        texts.append(rng.choice([" ", " ", " ", "\n", "\x0b\x0c"]).join(parts))
    texts += [
        "ab " * 90,
        "a" * 101,
        "\x00" * 150,
        "é" * 70 + "è",
        "x\N{NO-BREAK SPACE}y " * 36,
    ]
    texts.append(" ".join([generate_text(rng, 40)] * 2))
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


def assert_query_matches_sql(query, spark: SparkSession, folder: str) -> None:
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(str(Path(folder) / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.execute(plain_sql.get_statement(query.__name__))
    actual = query(spark, folder)
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())
