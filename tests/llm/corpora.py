"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    *(
        "count",
        "row",
        "_salt",
        "group_key",
        "digest",
        "kept",
        "line",
        "line_no",
        "start",
        "spans",
        "home",
    ),
    *(
        "member",
        "group",
        "size",
        "label",
        "window",
        "item_id",
        "quality",
        "score",
        "lot",
        "secrets",
        "position",
    ),
    *(
        "a",
        "b",
        "after",
        "part_no",
        "a_ids",
        "toxic",
        "share",
        "features",
        "word",
        "n",
        "length",
        "form",
        "role",
    ),
)

_SYLLABLES = ("ba", "ke", "mi", "no", "tu", "ré", "sha", "lo", "vin", "ß")


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def with_edge_case_rows(texts: Iterable[str | None]) -> Rows:
    """Assign the texts sequential ids from 0 and shuffle in nulls, blanks, duplicate rows and ids, and a very long text."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 70)
    rows: Rows = [
        *enumerate(texts),
        (None, duplicate_text),
        (None, None),
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n \n"),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-5, "a lesser text"),
        (-5, None),
        (-5, f"the greater text {random_text(rng, 60)}"),
        (-(2**63), "İ\0 ǅ 漢字 😀\x0b\x0cΣ end"),
        (2**63 - 1, random_text(rng, 30_000)),
    ]
    rng.shuffle(rows)
    return rows


def texts_by_id(rows: Rows) -> dict[int, str | None]:
    """Deduplicate the rows by id, keeping the maximum text and dropping null ids. The result is ordered by id."""
    sorted_rows = sorted(
        (doc_id, text is not None, text) for doc_id, text in rows if doc_id is not None
    )
    return {doc_id: text for doc_id, _, text in sorted_rows}


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame from the rows, with ``CLASHING_COLUMNS`` as extra columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that there is one row per document."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:] for row in rows}
