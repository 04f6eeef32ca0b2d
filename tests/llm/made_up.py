"""Small synthetic corpora for the tests."""

import random
import re
import string

from followthrough.llm.tables import SCHEMAS
from tests.support import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    *("row", "key", "size", "document", "block", "group", "hash", "score", "position"),
    *("host", "draw", "stretch", "target", "shard", "slot", "at", "words", "side"),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowered(text):
    return (text or "").translate(_ASCII_LOWER)


def random_text(seed, num_words, alphabet="aeioubdgklmnprst"):
    """Generate random words, sampling about a third of them from a small set of short, frequent words."""
    rng = random.Random(seed)
    frequent_words = [alphabet[start : start + 2] for start in range(8)]
    return " ".join(
        (
            rng.choice(frequent_words)
            if rng.random() < 0.33
            else "".join(rng.choices(alphabet, k=rng.randint(3, 11)))
        )
        for _ in range(num_words)
    )


def replace_words(text, positions):
    """Replace the words at the given positions with placeholders that depend on the full set of positions."""
    return " ".join(
        f"edit{i}x{sum(positions)}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and an id with two texts."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\v\f", "en", None),
        (9004, "One", None, "web"),
        (9005, "ÉTÉ été İ 🙂 \x00", "en", "wéb"),
        (9006, random_text(9006, 60_000), "en", "web"),
        (9007, "x" * 200_000, "en", "web"),
        (9008, random_text(9008, 80), "en", "web"),
        (9008, random_text(9008, 80), "en", "web"),
        (9008, random_text(9009, 80), "en", "web"),
        (None, random_text(9010, 80), "en", "web"),
    ]


def documents(spark, rows, add_clashing_columns=True):
    """Build a documents DataFrame from (id, text) tuples with optional trailing language and source fields."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = make_df(spark, padded_rows, SCHEMAS["documents"])
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS if add_clashing_columns),
    )
