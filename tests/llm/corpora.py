"""Small test corpora. All words, credentials and corrupted text in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "sk ul rø gen bj ard st ikk hv or".split(),
    "south": "la mi ño ta ci ón pe ro da lle".split(),
    "east": "zh ao xi ng qu an wu yi sh en".split(),
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "0 row block count digest draw fields fingerprint found key keys marks offset spent a.b".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its ``doc_id``."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return typical rows plus edge cases: a null in each column, empty and very long texts, and duplicates."""
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang, "web")
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (None, generate_text(rng, 30), "north", "web"),
        (100, None, "north", "web"),
        (101, generate_text(rng, 30), None, "web"),
        (102, generate_text(rng, 30), "north", None),
        (None, None, None, None),
        (103, "", "north", "web"),
        (104, " \t\n", "north", "web"),
        (105, generate_text(rng, 200_000), "north", "books"),
        (106, rows[0][1], "north", "web"),
        (107, "🙂 \0 12 ¿?", "south", "web"),
        rows[1],
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])
