"""Small test corpora. All texts, hosts and benchmark items are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """rank text_hash row node parent bucket tile start end spans cut counts host failed kept first hits key
count weight length piece draw pool sequence_id offset n_words fingerprint component_id item_id score step""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "One  TWO\tthree",
    "one two three four",
    "ÉCOLE école İstanbul ß 漢字 😀 non\u00a0breaking wide\u3000space \x00 zero \x1f unit",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "echo " * 400,
    "same line\nsame line\n\n \nsame line \r\nsame line",
    "#*$%&|<> 12 34, it's <|endoftext|> e\u0301 \u0301",
]


def generate_text(
    seed: Hashable,
    n_words: int,
    syllables: Sequence[str] = "ka lo mi ner tu sha ve ob ri dan".split(),
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "other") -> str:
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    full_rows = [
        (*row, *("en", "site.example")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    docs = spark.createDataFrame(document_table(rows)).repartition(3)
    return (
        docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, an ID with two texts, and nulls in every column."""
    duplicate_row = (-5, generate_text("twice", 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (-5, generate_text("other", 60)),
        (None, generate_text("no id", 60)),
        (None, None, None, None),
        (2**62, generate_text("long", 30_000), None, None),
    ]


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_connected_components[T](nodes: Sequence[T], has_edge) -> list[list[T]]:
    """Find connected components by brute-force pairwise comparison."""
    components: list[list[T]] = []
    for node in nodes:
        adjacency = [
            any(has_edge(node, other) for other in component)
            for component in components
        ]
        merged = [
            other
            for component, is_adjacent in zip(components, adjacency)
            if is_adjacent
            for other in component
        ]
        components = [
            component
            for component, is_adjacent in zip(components, adjacency)
            if not is_adjacent
        ] + [[*merged, node]]
    return components


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
