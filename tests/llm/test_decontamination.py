import random

import pytest

from tallyloom.llm import decontamination
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "exceeded",
    [[], ["BYTES"], ["BYTES", "HASHES"]],
    ids=["broadcast", "thinned", "shuffled"],
)
def test_hits_match_reference_implementation(spark, monkeypatch, exceeded):
    for limit in exceeded:
        monkeypatch.setattr(decontamination, f"MAX_BROADCAST_{limit}", 0)
    rng = random.Random(0)
    question = generate_text(1, 30).split()
    items = [
        *[(2, " ".join(question))] * 2,
        (10, " ".join(question[5:20])),
        (None, "nameless but present"),
        *enumerate(
            [
                None,
                "?!",
                "Solo",
                "two words",
                "É é 日本語のテキスト、句読点。",
                "z " * 12,
            ],
            start=20,
        ),
        *(
            (30 + i, " ".join(rng.choices("xy", k=rng.randint(6, 14))))
            for i in range(15)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(question[start:stop])
            for start, stop in [(0, 30), (0, 9), (0, 10), (20, 30), (21, 30), (4, 21)]
        ),
        ",\n".join(question).upper(),
        " ".join([*question[:12], "gap", *question[12:], *question[:10]]),
        " ".join(reversed(question)),
        f"{generate_text(2, 100_000)} {' '.join(question)}",
        "solo",
        "two_words[SOLO]two; words two",
        "nameless but present",
        "é é 日本語のテキスト、句読点。",
        "z " * 20_000,
        *(" ".join(rng.choices("xy", k=rng.randint(5, 60))) for _ in range(60)),
    ]
    actual = sorted(
        decontamination.find_contamination(
            make_docs_df(spark, texts), table(spark, items, ITEMS_SCHEMA)
        ).collect()
    )
    for row, (n_words, hit_positions, item_ids) in zip(
        actual, plain.contamination(texts, items), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == hit_positions
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [
        (None, "a leak"),
        (None, "fine"),
        (1, None),
        (1, "a leak"),
        (1, "a leak"),
        (1, "fine"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "row", "words", "item_id", "n_hit"
    )
    benchmark = with_conflicting_columns(
        table(spark, [(7, "A leak.")], ITEMS_SCHEMA), "doc_id", "window"
    )
    actual = collect_sorted_rows(
        decontamination.find_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
    )
    assert actual == [
        (None, 1, 0),
        (None, 2, 2),
        (1, 0, 0),
        (1, 1, 0),
        (1, 2, 2),
        (1, 2, 2),
    ]
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_df) == [
        (*rows[i], *["clash"] * 4) for i in (1, 2, 5)
    ]


def test_empty_tables(spark):
    assert (
        decontamination.find_contamination(
            make_docs_df(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    actual = decontamination.find_contamination(
        make_docs_df(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(actual) == [(0, 2, 0, [], [])]
