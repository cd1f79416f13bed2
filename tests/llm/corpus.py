"""Small test corpora. All texts, names, addresses and keys in this directory are synthetic."""

import random

from tests.support import create_df, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "nul\x00byte \x1c\x85\xa0\u2028\u3000end",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ",
    "日本語のテキスト 😀😀 𝒳𝒴 ١٢٣ Ⅷ ½",
    "it's we'RE ''ll 'd' <|endoftext|>",
]
SYLLABLES = {
    "en": "th he in er an re on at en nd ing ed ly",
    "de": "ch ein sch ung ie ü ß keit ge be tz ä",
    "ru": "ст но то на ен ов ни ра во ко",
}


def generate_text(seed, n_words, lang="en"):
    """Generate pseudorandom text that shares no passage with text from other seeds."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_df(
        spark, DOCUMENT_SCHEMA, [(n, text, "en", "web") for n, text in enumerate(texts)]
    )


def index_by_doc_id(df, *columns):
    """Collect a dict mapping ``doc_id`` to a column's value, or to a tuple for multiple columns."""
    records = collect_records(df.select("doc_id", *columns))
    values_by_id = {row.pop("doc_id"): tuple(row.values()) for row in records}
    return (
        values_by_id
        if len(columns) > 1
        else {doc_id: value for doc_id, (value,) in values_by_id.items()}
    )
