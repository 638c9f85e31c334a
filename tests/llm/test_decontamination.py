import random
import re
from contextlib import nullcontext
from itertools import combinations

import pytest

from latebird.llm import jobs
from latebird.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpus import (
    by_id,
    make_documents,
    replace_random_words,
    random_text,
    has_python_operator,
    read_table_rows,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = {
    1: random_text(1, 40),
    2: random_text(2, 16),
    3: random_text(3, 13),
    4: random_text(4, 12),
    5: None,
    6: "",
}


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(texts):
    overlaps = []
    for doc_id, text in texts.items():
        tokens = re.findall(r"\w+", (text or "").lower())
        for item_id, item in BENCHMARK_ITEMS.items():
            matches_by_offset = {}
            for item_pos, item_token in enumerate((item or "").split()):
                for doc_pos in (
                    i for i, token in enumerate(tokens) if token == item_token
                ):
                    matches_by_offset.setdefault(doc_pos - item_pos, []).append(doc_pos)
            for matches in matches_by_offset.values():
                if window_starts := [
                    k
                    for k in range(len(matches) - 12)
                    if matches[k + 12] - matches[k] < 16
                ]:
                    span = matches[window_starts[0] : window_starts[-1] + 13]
                    start, end = span[0], span[-1] + 1
                    overlaps.append(
                        (
                            doc_id,
                            item_id,
                            start,
                            end,
                            len(span),
                            end - start - len(span),
                        )
                    )
    return sorted(overlaps)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    corpus = [
        BENCHMARK_ITEMS[3].upper().replace(" ", ",\n"),
        BENCHMARK_ITEMS[4],
        None,
        "",
        "?!",
    ]
    for seed in range(150):
        item = BENCHMARK_ITEMS[rng.choice([1, 2, 3])]
        leaked_text = replace_random_words(
            item, seed, rng.randrange(len(item.split()) // 3)
        )
        corpus.append(
            f"{random_text(seed + 10, rng.randrange(230, 270))} {leaked_text} {random_text(-seed - 500, seed % 4)}"
        )
    return dict(
        enumerate(
            [
                *corpus,
                f"{random_text(9, 50_000)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}",
            ]
        )
    )


def test_masks_match_every_window_with_three_substitutions():
    rule = OverlapRule()
    placements = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for shift in range(rule.window - len(mask) + 1)
    ]
    for substitutions in combinations(range(rule.window), rule.window - rule.matches):
        assert any(
            mask_positions.isdisjoint(substitutions) for mask_positions in placements
        )


def test_rule_is_accepted_iff_masks_are_lossless():
    rng, outcomes = random.Random(1), set()
    for _ in range(300):
        window = rng.randrange(4, 12)
        matches = rng.randrange(window - 3, window + 1)
        masks = tuple(
            f"{rng.randrange(1, 64, 2):b}" for _ in range(rng.randrange(1, 3))
        )
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in masks
            for shift in range(window - len(mask) + 1)
        ]
        is_lossless = all(
            any(
                mask_positions.isdisjoint(substitutions)
                for mask_positions in placements
            )
            for substitutions in combinations(range(window), window - matches)
        )
        outcomes.add(is_lossless)
        with (
            nullcontext()
            if is_lossless
            else pytest.raises(ValueError, match="can miss")
        ):
            OverlapRule(matches, window, masks)
    assert outcomes == {True, False}


@pytest.mark.parametrize(
    "rule",
    [
        {"matches": 0},
        {"matches": 17},
        {"matches": 10},
        {"masks": ()},
        {"masks": ("110",)},
    ],
)
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        OverlapRule(**rule)


def test_overlaps_match_brute_force_without_python_udfs(spark, texts):
    benchmark_df = make_benchmark(
        spark, [*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1])]
    )
    overlaps_df = find_overlaps(
        make_documents(spark, with_edge_case_rows(texts)), benchmark_df
    )
    expected = brute_force_contamination(texts)
    assert sorted(map(tuple, overlaps_df.collect())) == expected
    assert max(row[-1] for row in expected) > 3 and len(expected) < len(texts) - 20
    assert not has_python_operator(overlaps_df)


def test_drop_contaminated_handles_null_item_id_without_broadcast(spark, as_if_large):
    docs = make_documents(
        spark,
        {
            1: f"so {BENCHMARK_ITEMS[2]}",
            2: random_text(7, 50),
            3: None,
            4: BENCHMARK_ITEMS[1],
        },
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, {2: BENCHMARK_ITEMS[2], None: BENCHMARK_ITEMS[1]})
    )
    assert clean_df.dtypes == docs.dtypes
    assert set(by_id(clean_df)) == {2, 3}


def test_verifies_all_candidates_in_document_with_thousands_of_hits(spark):
    instruction = random_text(20, 12)
    items = {n: f"{instruction} answer{n % 2}" for n in range(3000)} | {-1: "la " * 13}
    docs = make_documents(
        spark, {1: f"{instruction} answer1", 2: instruction, 3: "la " * 5000}
    )
    flags = by_id(flag_contamination(docs, make_benchmark(spark, items)))
    assert flags[1] == (True, list(range(1, 3000, 2)), 1500 * 13)
    assert flags[2] == (False, [], 0)
    assert flags[3] == (True, [-1], (5000 - 12) * 13)


def test_empty_tables(spark):
    flags = flag_contamination(
        make_documents(spark, {1: BENCHMARK_ITEMS[1]}), make_benchmark(spark, [])
    )
    assert by_id(flags) == {1: (False, [], 0)}
    assert (
        flag_contamination(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_job_flags_all_documents_containing_benchmark_items(spark, medium_data):
    items = [item["text"] for item in read_table_rows(medium_data, "benchmark")]
    docs = read_table_rows(medium_data, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        i
        for i, row in by_id(jobs.benchmark_leaks(spark, medium_data)).items()
        if row[0]
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(docs)
    )
