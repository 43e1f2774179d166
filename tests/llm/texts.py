"""Small test corpora. All text is synthetic, including the insults and garbled strings."""

import random
import re
from itertools import accumulate, product

from tests.samples import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el is or um".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

INSULTS = ["zorkhead", "zorkface", "blargh", "snivlet", "grubnik"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two Words",
    "  leading and trailing  \n\n",
    "ÄÖÜ İstanbul ΟΔΟΣ é ﬁn straße 日本語のテキスト 🙂👍🏽",
    "wide  spaces \n　 and \u0085 controls\x00\x1c \x1f here",
    "it's they'll I'D 12345 3.14 a_b #*$%&|<>",
    "before\n\n<|endoftext|>  <|startoftext|> after<|endoftext|",
    "line\nline\n \n \nline\r\nother\nline",
    "a" * 5000,
    "la " * 400,
]


def generate_prose(seed, num_words=120):
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def replace_random_words(text, count, seed, replacements=None):
    """Return the text with `count` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = (
            rng.choice(replacements) if replacements else f"x{rng.getrandbits(30)}"
        )
    return " ".join(words)


def edge_case_rows():
    """Return rows with edge-case and very long texts, plus a duplicate row and a row with a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose("long", 30_000), generate_prose("short")]
        )
    )
    return [*rows, rows[-1], (None, generate_prose("nameless"))]


def docs(spark, rows, *extra_columns):
    """Build a multi-partition DataFrame with extra columns whose names may collide with an operator's own."""
    schema = ", ".join(
        [
            DOCS_SCHEMA,
            *[f"`{name}` string" for name in ("odd.name", "_", *extra_columns)],
        ]
    )
    return make_df(
        spark, [(*row, *["own"] * (2 + len(extra_columns))) for row in rows], schema
    ).repartition(3)


def split_text(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_text_lowercase(text):
    return split_text(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sort_rows(rows):
    """Sort tuples with nulls first, matching `collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
