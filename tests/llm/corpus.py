"""Small test corpora. All text and personal data is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

COMMON_WORDS = {
    "en": "the of and to a in is that it was".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
SYLLABLES = {
    "en": "th er on an re he ed nd ha at".split(),
    "de": "sch ung ei ä ü keit ver ge lich ß".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çode 日本語 😀 \x00     x",
    "a\r\nb\x0bc\x0cd  e\n\n",
]
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "n_words kept count key value line place first shard bucket document variant node page high low digest "
    "spans score matches removed_lines position token_ids language word id a.b"
).split()

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choices(COMMON_WORDS[language], range(10, 0, -1))[0]
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(
        f"{generate_word().capitalize()}." if rng.random() < 0.08 else generate_word()
        for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the four corpus tables to Parquet; omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema.items())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
