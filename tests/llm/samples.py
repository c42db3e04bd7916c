"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

from pyspark.sql.functions import lit

from orderlens.sources.tables import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "bra", "on", "di", "vel")
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "document document_ copy row item group bin size place lot score count kind start end value word words rows"
    " fingerprint recipe held_out shard mix_shard stays label bytes is_last whole target block Offset"
).split()


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "web"),
    (4, generate_text(4), "books"),
    (4, generate_text(4), "books"),
    (5, generate_text(5), "web"),
    (5, generate_text(6), "web"),
    (None, generate_text(7), "web"),
    (None, None, None),
    (6, "ÉCOLE 地図🎈 a b \x00 end", ""),
    (7, "école 地図🎈 a b \x00 END", "web"),
    (8, "École 地図🎈 A B \x00 END", "Zeitung"),
    (-9, generate_text(9, 60_000), "books"),
    (2**62, generate_text(9, 60_000) + " tail", "books"),
]


def documents(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return create_small_dataframe(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    )
