"""Small corpora for testing the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally. Extra input columns with these names must not affect results.
CONFLICTING_COLUMNS = (
    "spans",
    "row",
    "rank",
    "size",
    "score",
    "fingerprint",
    "words",
    "x",
    "epoch",
    "n_words",
    "start",
    "count",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ne",
        "ti",
        "ro",
        "mu",
        "ka",
        "sé",
        "lo",
        "vi",
        "dan",
        "per",
        "schö",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, lang, source) rows and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    docs = make_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return docs.withColumns(
        {
            "n_chars": F.length("text").cast("bigint"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")),
        }
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return unsorted rows with duplicates, shared passages, periodic and very long texts, NULLs and repeated ids."""
    passage = generate_text(1, 70)
    return [
        (40, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
        (7, passage),
        (-3, f"{generate_text(4, 25)}\n\n{passage}"),
        (1 << 40, passage.replace(" ", " \t\r\n")),
        (8, None),
        (9, ""),
        (10, " \n\x0b\x0c "),
        (11, "two words here 😀"),
        (12, "ha " * 400),
        (13, "a" * 700),
        (
            14,
            f"{generate_text(5, 19)} x {generate_text(5, 19)} y {generate_text(6, 20)} z {generate_text(6, 20)}",
        ),
        (15, f"{generate_text(7, 20_000)} {passage} {generate_text(7, 300)}"),
        (16, passage.upper()),
        *((100 + i, generate_text(8, 60)) for i in range(30)),
        *(
            (
                200 + i,
                f"{generate_text(300 + i, 20)} {generate_text(9, 13)} {generate_text(400 + i, 20)}",
            )
            for i in range(30)
        ),
        (7, passage),
        (17, f"b {passage}"),
        (17, f"a {generate_text(10, 40)}"),
        (17, None),
        (None, passage),
    ]


def deduplicate_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return one text per non-NULL id, sorted by id, using the same tie-breaking as the operators."""
    texts = {}
    for doc_id, _, text in sorted(
        (row[0], row[1] is None, row[1] or "") for row in rows if row[0] is not None
    ):
        texts.setdefault(doc_id, text)
    return texts
