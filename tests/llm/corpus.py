"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.helpers import create_df

# Names the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    key row data digest keep_id group_size spans suspects cut chunks lines label draw features site
    n_tokens bucket rank piece total toxicity pii n_removed_lines profile hash _rank _salt
""".split()

_SYLLABLES = "ba ke li mo nu pe ra si to vu wa xe yo zi än é".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for word in words(rng, n_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(docs):
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_NAMES}
    return docs.withColumns({**extra_columns, "odd.name": lit(None).cast("int")})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(0)
    duplicate_text = "\n".join(generate_text(rng, 12) for _ in range(12))
    long_text = "\n".join(generate_text(rng, 10) for _ in range(12_000))
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t\r\n"),
            (4, None),
            (-5, "x"),
            (2**63 - 2, "😀 \0 ß İ"),
        ],
        *[
            (6, duplicate_text),
            (6, duplicate_text),
            (7, duplicate_text),
            (None, duplicate_text),
        ],
        *[
            (8, generate_text(rng, 60)),
            (8, generate_text(rng, 60)),
            (None, generate_text(rng, 60)),
            (None, None),
        ],
        *[(9, long_text), (10, "a" * 300_000), (11, "la " * 50_000)],
    ]
