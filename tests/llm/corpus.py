"""Synthetic test documents: text generated from invented words, plus edge cases."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations, product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from smeltery.session import create_small_dataframe

SYLLABLES = ["ba", "de", "fi", "go", "ku", "lé", "mo", "na", "ri", "sü", "ta", "vo"]
VOCABULARY = [
    "".join(syllables)
    for size in (1, 2, 3)
    for syllables in product(SYLLABLES, repeat=size)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one one one one one one one",
    "it's  two\u00a0words,\n\nthree  \n 4,5!",
    "ÄÖÜ äöü İ ΟΔΟΣ e\u0301 日本語のテキスト 😀\x00nul",
    "<|endoftext|> <|startoftext|>",
    "x" * 5_000,
]

# Names that operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "carried",
        "row_no",
        "id",
        "node",
        "group",
        "label",
        "fold",
        "size",
        "shard",
        "slot",
    ),
    *(
        "score",
        "kept",
        "n_words",
        "length",
        "host",
        "source",
        "first",
        "name",
        "count",
        "a.b",
    ),
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text whose word frequencies follow Zipf's law."""
    return " ".join(
        random.Random(str(seed)).choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    )


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with random tokens."""
    words = text.split()
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, duplicates, a reused ID and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text("long", 60_000)], start=first_id)
    )
    return [
        *rows,
        rows[0],
        rows[3],
        (first_id + 3, "another text"),
        (None, "no id"),
        (None, None),
    ]


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = create_small_dataframe(spark, rows, schema).coalesce(3)
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a :func:`table` with ``doc_id`` and ``text`` columns."""
    return table(spark, rows, "doc_id bigint, text string")


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append token ID 2."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def components_by_brute_force(
    ids: Sequence[int | None], is_linked
) -> list[tuple[int | None, int]]:
    """For each node, return the minimum ID in its connected component and the node's degree."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if components[i] is not components[j]:
                components[i] |= components[j]
                for node in components[j]:
                    components[node] = components[i]
    non_null_ids = (
        [ids[node] for node in component if ids[node] is not None]
        for component in components
    )
    return [
        (min(member_ids, default=None), degree)
        for member_ids, degree in zip(non_null_ids, degrees)
    ]
