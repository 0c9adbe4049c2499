"""Small test corpora and helpers. All texts, credentials and toxic samples in these tests are synthetic."""

import random
import re

from tests.support import create_df

SYLLABLES = "an er th in on re ou st ing ble tion é ñ keit".split()

# Names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = """key row part tie draw shard slot host words lines spans masked found start length offset score
    n_words n_tokens kept text_id class_id signature count a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading, trailing and   inner\n\n\nspace. \n",
    "It's 3.14, isn't it?! e.g. a,b..c",
    "no-break\u00a0 space\u2003 \u3000\nand\u0085 next line",
    "İSTANBUL ΣΟΦΟΣ Straße e\u0301 \u0301 😀😀 漢字だけの文章",
    "special <|endoftext|> strings<|endoftext|><s> </s> <unk> <0x0A> ▁marks▁ ▁",
    "nul \x00 and\x00controls \x1c\x1f\x7f",
    "x" * 5000,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).rstrip()


def make_edge_case_rows():
    """Return (id, text) rows with normal, edge-case and very long texts, duplicate rows and ids, and null ids."""
    texts = [
        *(generate_text(seed, 30 + 7 * seed) for seed in range(30)),
        *EDGE_CASE_TEXTS,
        generate_text(99, 60_000),
    ]
    rows = [(3 * i - 10, text) for i, text in enumerate(texts)]
    rows += [
        rows[4],
        (rows[5][0], generate_text(100, 40)),
        (None, generate_text(101, 40)),
        (None, None),
        (2**62, rows[6][1]),
    ]
    random.Random(0).shuffle(rows)
    return rows


def documents(spark, rows):
    """Create a documents DataFrame from (id, text[, source]) rows, adding columns with colliding names."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    schema += "".join(f", `{name}` string" for name in COLLIDING_COLUMN_NAMES)
    records = (
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
            *COLLIDING_COLUMN_NAMES,
        )
        for doc_id, text, *source in rows
    )
    return create_df(spark, schema, records)


def collect_sorted_tuples(df, *columns):
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def reference_split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()
