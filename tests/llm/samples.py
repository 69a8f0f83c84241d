"""Synthetic texts and DataFrames for the tests."""

import random

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th er in an re on ed st ing ly ou sh".split(),
    "fr": "é eau ou ai que le è ment eux oi ç tre".split(),
    "de": "sch ei ung ü en ge ch ver keit tz ö ß".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ж".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "It's   DON'T we'll,they've.  \n\n End!?  ",
    "ΟΔΟΣ İstanbul STRAẞE ǅ é ́a Å",
    "no break em　wide\u0085next\x1cfile᠎ ​ zero\x00nul\x0b\x0cend    x",
    "日本語のテキスト、句読点。 😀👨‍👩‍👧 ١٢٣ ½ 12345",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>. <|ENDOFTEXT|> <|endoftext| </w>",
    "a" * 5_000 + " " * 300 + "!" * 777,
]


def generate_text(seed, n_words, lang="en"):
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_docs_df(spark, texts):
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))
