"""Tests for benchmark contamination detection. The questions are synthetic."""

import re

import pytest

from registry_lake.llm import decontamination, queries, templates
from registry_lake.llm.templates import Slot
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import (
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = (
    "{a} walks {x} {unit} to school and {b} walks {y} {other_unit} to the shop. "
    "How much further does {c} walk than {d}, if both come back the same way?"
)


def make_question(a="Ana", b="Bruno", x="12", y="3", unit="km", **overrides):
    slots = {
        "a": a,
        "b": b,
        "c": a,
        "d": b,
        "x": x,
        "y": y,
        "unit": unit,
        "other_unit": unit,
    }
    return TEMPLATE.format(**slots | overrides)


def embedded(text, seed=0):
    return f"{random_text(seed, 30)} {text} {random_text(seed + 1, 30)}"


def test_numbers_names_and_units_become_typed_slots():
    template = templates.as_template(
        templates.tokenize(["If Tom Lee pays $1,200.50 for twenty five kg", "Ana"])
    )
    word, number, name, unit = Slot
    assert template.slots.tolist() == [
        word,
        name,
        word,
        unit,
        number,
        word,
        number,
        unit,
        name,
    ]
    assert template.rows.tolist() == [0] * 8 + [1]


def test_detects_item_variants_with_consistent_slot_values(spark, as_if_large):
    contaminated_texts = [
        make_question(),
        make_question().upper(),
        make_question().lower().replace(" ", " \n "),
        make_question(x="7.5", y="forty two"),
        make_question("Mary Ann", "Li", "1,000", "9", "miles"),
        make_question("Kim", "Joe") + " " + make_question("Joe", "Kim"),
        make_question("Kim", "Joe").replace("the shop", "the corner shop"),
        " ".join(make_question().split()[3:17]),
    ]
    clean_texts = [
        make_question(
            "Kim", "Joe", "5", "6", c="Max", d="Eve", unit="miles", other_unit="kg"
        ),
        make_question("Kim", "Kim", "5", "6"),
        make_question("someone", "nobody", "some", "more", "steps"),
        " ".join(make_question().split()[3:12]),
        "1 km 2 km 3 km Ana 4 km 5 km Bruno 6",
    ]
    docs = make_df(
        spark,
        [
            (doc_id, embedded(text, doc_id))
            for doc_id, text in enumerate(contaminated_texts + clean_texts)
        ],
    )
    matches = (
        decontamination.find_contamination(
            docs, make_df(spark, [(5, make_question())], ITEM_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.item_id) for row in matches] == [
        (doc_id, 5) for doc_id in range(len(contaminated_texts))
    ]
    assert [(row.coverage, row.verbatim) for row in matches[:5]] == [(1, True)] * 3 + [
        (1, False)
    ] * 2


def test_handles_edge_case_documents_and_items(spark):
    short_text = "what colour is a ripe lemon"
    chinese_text = "小明有几个苹果请你算一算"
    null_id_text = random_text("unnumbered", 20)
    items = [
        (1, make_question()),
        (1, make_question()),
        (2, make_question()),
        (3, short_text),
        (4, chinese_text),
        (None, null_id_text),
    ]
    items += [(5, None), (6, ""), (7, "x"), (8, "it's we'll")]
    contaminated_rows = [
        (9000, f"{random_text('long', 100_000)} {make_question()}", [1, 2]),
        (None, embedded(short_text), [3]),
        (2, f"问题{chinese_text}谢谢", [4]),
        (3, null_id_text, []),
        (3, null_id_text, []),
    ]
    split_item_rows = [(10, "what colour is"), (11, "a ripe lemon")]
    docs = with_extra_columns(
        make_df(
            spark,
            [
                *edge_case_documents(),
                *split_item_rows,
                *(row[:2] for row in contaminated_rows),
            ],
        )
    )
    benchmark = with_extra_columns(make_df(spark, items, ITEM_SCHEMA))

    flagged_df = decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids"
    )
    expected_clean = [
        (doc_id, False, []) for doc_id, _ in [*edge_case_documents(), *split_item_rows]
    ]
    assert to_multiset(flagged_df) == to_multiset(
        [
            *expected_clean,
            *((doc_id, True, item_ids) for doc_id, _, item_ids in contaminated_rows),
        ]
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset([*edge_case_documents(), *split_item_rows])


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_common_phrase_generates_no_candidates_but_counts_toward_coverage(
    spark, monkeypatch, as_if_large, broadcast_rows
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    common_phrase = "which of the following is the most likely cause of"
    passage = random_text("passage", 15)
    items = [
        (item_id, f"{common_phrase} {random_text(f'ask {item_id}', 10)}")
        for item_id in range(40)
    ]
    items += [
        (item_id, f"{passage} {random_text(f'ask {item_id}', 35)}")
        for item_id in range(40, 50)
    ]
    texts = [embedded(" ".join(items[7][1].split()[:12])), embedded(passage)]
    texts += [embedded(common_phrase, 2 * i) for i in range(60)]
    docs = make_df(spark, list(enumerate(texts)))
    benchmark = make_df(spark, items, ITEM_SCHEMA)

    expected = [
        (0, 7, 12 / 20, True),
        *((1, item_id, 15 / 50, True) for item_id in range(40, 50)),
    ]
    assert to_multiset(
        decontamination.find_contamination(docs, benchmark)
    ) == to_multiset(expected)
    matching_windows = decontamination._find_matching_windows(
        docs, benchmark, decontamination.ContaminationCriteria()
    )
    assert matching_windows.select("key", "item").distinct().count() < len(texts)


def test_heavily_duplicated_row_produces_one_match(spark):
    docs = make_df(spark, [(None, make_question("Kim", "Joe"))] * 3000)
    matches = decontamination.find_contamination(
        docs, make_df(spark, [(5, make_question())], ITEM_SCHEMA)
    )
    assert to_multiset(matches) == to_multiset([(None, 5, 1.0, False)])


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = decontamination.flag_contaminated(
        make_df(spark, [(1, make_question())]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert to_multiset(flagged_df.drop("text")) == to_multiset([(1, False, [], 0.0)])


def test_query_finds_all_exact_matches_and_requires_ngram_overlap(spark, sample):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    items = {
        item["item_id"]: tokenize(item["text"])
        for item in table_rows(sample, "benchmark")
    }
    docs = {
        doc["doc_id"]: f" {' '.join(tokenize(doc['text'] or ''))} "
        for doc in table_rows(sample, "documents")
    }
    exact_matches = {
        (doc_id, item_id)
        for item_id, tokens in items.items()
        for doc_id, text in docs.items()
        if f" {' '.join(tokens)} " in text
    }
    matches = {
        (row.doc_id, item_id)
        for row in queries.benchmark_leaks(spark, sample).collect()
        for item_id in row.item_ids
    }
    assert exact_matches and exact_matches <= matches
    for doc_id, item_id in matches - exact_matches:
        assert any(
            " ".join(items[item_id][start : start + 8]) in docs[doc_id]
            for start in range(len(items[item_id]) - 7)
        )
