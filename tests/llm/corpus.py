"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
_SYLLABLES = "ba co di fu ga he ki lo mu ne pa ri so tu va é ün".split()
_FUNCTION_WORDS = "the of and a to in is it".split()
# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "amount batch cell count doc document domain draw dropped end epoch found key kept leaf level "
    "line lines n_shingles n_tokens n_words offset path position row row_key score set_id shard "
    "slot spans start stratum text_bytes training words"
).split()


def create_docs_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` tuples.

    The result also includes every column in `CONFLICTING_COLUMNS`.
    """
    records = [dict(zip(_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def prose(seed: int, length: int = 60) -> str:
    """Generate `length` synthetic words, grouped into sentences."""
    rng, tokens = random.Random(seed), []
    for _ in range(length):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        starts_sentence = not tokens or tokens[-1].endswith(".")
        tokens.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(tokens)


def junk(seed: int, length: int = 60) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    tokens = prose(seed, length).split()
    return [
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(word for word in tokens if len(word) > 3),
        " ".join(word for word in tokens[:6] for _ in range(length // 6)),
    ][seed % 4]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, unusual whitespace and duplicates."""
    return [
        (900, None, None, None),
        (901, "", "en", None),
        (902, " \t\n\x0b\x0c\r ", None, "web"),
        (None, prose(903), "en", "web"),
        (904, prose(904), "en", "web"),
        (904, prose(904), "en", "web"),
        (
            905,
            "ÉCOLE École İstanbul \U0001f600 K\x00K\x0bnext\x1cline\r\n",
            "fr",
            "web",
        ),
        (906, prose(906, 30_000).replace(". ", ".\n"), "en", "web"),
        (907, "x" * 200_000, "en", "web"),
        (-908, "one", "en", "web"),
    ]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
