"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from signalbox.llm.tokenizing import resolve_tokenizer_path
from signalbox.operators.relational import literal_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion ly sh wh ou ea".split(),
    "de": "en er ch sch ein ung ge be ver keit heit lich au ie tz pf ü ö ä ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ро пр по ли ще ый ть ся ж я".split(),
}

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key document line line_no line_id lines removed page host digest kept score n_words n_tokens "
    "fingerprint component component_id token_ids start offset shard rank passage scan matches "
    "lang_pred _rank _shortened _merged a.b"
).split()


def generate_text(seed: object, num_words: int = 80, lang: str = "en") -> str:
    """Generate pseudo-words that resemble ``lang``, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_paragraphs(
    seed: object, num_lines: int, words_per_line: int = 30, lang: str = "en"
) -> str:
    """Generate multiple lines of synthetic text."""
    return "\n".join(
        generate_text((seed, line_no), words_per_line, lang)
        for line_no in range(num_lines)
    )


EDGE_CASE_ROWS = [
    (1, generate_paragraphs(1, 4)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c \n"),
    (5, "one"),
    (
        6,
        "It's  two words,　or\x1fthree?\r\n\r\n  indented\n\n\nZoë's 12,345.6 <|endoftext|> ",
    ),
    (7, "ÉCOLE İstanbul ΟΔΟΣ 漢字かな 😀👩‍👩‍👧 é ́ \x00 ▁   \x85x"),
    (8, "1234 ?! ###"),
    (9, generate_paragraphs(9, 300, 100)),
    (10, "a" * 20_000),
    (11, generate_paragraphs(11, 3)),
    (11, generate_paragraphs(11, 3)),
    (12, generate_paragraphs("first", 3)),
    (12, generate_paragraphs("second", 3)),
    (None, generate_paragraphs("no id", 3)),
    (None, None, None, None),
    (-5, generate_paragraphs(-5, 3), None, None),
    (2**62, generate_paragraphs(1, 4)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    defaults = (None, None, "en", "site")
    padded_rows = [(*row, *defaults[len(row) :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return literal_rows(spark, rows_with_length, SCHEMA).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_documents(docs: DataFrame, folder: object) -> str:
    """Write the documents as Parquet input for the jobs and return the folder path."""
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows of hashable values to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> set[frozenset]:
    """Compute the connected components of a small graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
