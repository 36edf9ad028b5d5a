"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "One TWO three",
    "one\ttwo  THREE\n",
    "Éa éa ÉA éa   x y İ ß ﬁ é ΟΔΟΣ",
    "日本語のテキスト 😀😀 𝒜 \x00 nul � ▁ ▁▁x <s> <0x41> <|endoftext|>",
    "line\nline\n\n \nline\r\nline",
    "ab " * 400,
]
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "best block bucket copies count end ids kept label page row score spans start".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` random words, 12 per line."""
    tokens = words(rng, count)
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, count, 12)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def documents(spark, texts, num_partitions: int = 3):
    """Create a documents DataFrame with conflicting extra columns from texts or (doc_id, text[, lang, source]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    rows = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), DOCUMENTS_SCHEMA
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def index_by_doc_id(df) -> dict:
    """Collect the rows into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
