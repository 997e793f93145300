"""Builders for small synthetic corpora."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ke li mo nu pra sti tor vel wun xa yo zed qui fro gle".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    anchor base count data digest doc end held_out home ids kept lang_pred length offset part piece
    payload removed score shard size slot spans start token verdict weight component_id item_id
""".split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def documents(spark, texts, partitions: int = 3):
    """Build a documents DataFrame, using each text's index as its id unless given (id, text)."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in _CONFLICTING_COLUMNS)
    )


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
