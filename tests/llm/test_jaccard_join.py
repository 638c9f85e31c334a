import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latebird.llm import jobs
from latebird.llm.components import connected_components
from latebird.llm.jaccard_join import drop_near_duplicates, jaccard_join
from latebird.llm.set_trie import SetTrie
from latebird.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.llm.corpus import (
    by_id,
    make_documents,
    replace_random_words,
    connected_component_ids,
    random_text,
    run_sql_on_documents,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_jaccard_join(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    neighbors = {
        i: [
            j
            for j, b in shingles.items()
            if i != j and a and 100 * len(a & b) >= 75 * len(a | b)
        ]
        for i, a in shingles.items()
    }
    component_ids = connected_component_ids(neighbors)
    return {
        i: (len(shingles[i]), component_ids[i], len(neighbors[i])) for i in shingles
    }


@pytest.fixture(scope="module")
def texts():
    base_text = random_text(1, 120)
    boilerplate = random_text(2, 60)
    chain_words = random_text(3, 400).split()
    corpus = [
        None,
        "",
        " \t\n",
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
    ]
    corpus += [replace_random_words(base_text, seed, seed % 6) for seed in range(70)]
    corpus += [f"{boilerplate} {random_text(100 + seed, seed)}" for seed in range(40)]
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
    corpus += ["a b c d e f g", "a b c d e f g h", "q r s t u v w", "q r s t u v w x y"]
    corpus += [
        "la " * 5,
        "la " * 500,
        random_text(4, 30_000),
        replace_random_words(random_text(4, 30_000), 0, 200),
    ]
    random.Random(0).shuffle(corpus)
    return {(index - 50) * 2**40: text for index, text in enumerate(corpus)}


@pytest.mark.parametrize("sizes", [{}, {"shard_tokens": 300, "party_size": 20}])
def test_jaccard_join_matches_brute_force(spark, texts, sizes):
    docs = make_documents(spark, with_edge_case_rows(texts))
    assert by_id(jaccard_join(docs, **sizes)) == brute_force_jaccard_join(texts)


def test_skipping_connected_pairs_preserves_components(spark, texts, as_if_large):
    result_df = jaccard_join(
        make_documents(spark, texts), count_links=False, shard_tokens=150, party_size=5
    )
    assert by_id(result_df) == {
        doc_id: row[:2] for doc_id, row in brute_force_jaccard_join(texts).items()
    }


def test_deduplication_keeps_min_id_per_component_and_preserves_schema(spark):
    texts = {
        3: random_text(1, 90),
        1: replace_random_words(random_text(1, 90), 0, 1),
        2: random_text(2, 9),
        4: None,
        5: None,
    }
    docs = make_documents(spark, with_edge_case_rows(texts))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert set(by_id(deduplicated_df)) == {1, 2, 4, 5}


def test_job_matches_reference_sql(spark, small_data):
    expected = run_sql_on_documents(small_data, NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert_same_rows(jobs.near_duplicate_documents(spark, small_data), expected)


def test_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    actual = by_id(
        connected_components(spark.createDataFrame(edges, "node long, root long"))
    )
    assert actual == {n: (0,) for n in range(1, 40)} | {
        n: (100,) for n in [*range(101, 200), 500]
    }


small_sets = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@settings(deadline=None)
@given(
    small_sets,
    small_sets,
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_trie_search_matches_brute_force(stored, probes, threshold):
    def to_trie_inputs(sets):
        return [np.array(sorted(token_set)) for token_set in sets], np.array(
            list(map(len, sets))
        )

    matches = SetTrie(*to_trie_inputs(stored)).similar(
        *to_trie_inputs(probes), threshold
    )
    assert sorted((i, j) for i, probe_indices in matches for j in probe_indices) == [
        (i, j)
        for i, a in enumerate(stored)
        for j, b in enumerate(probes)
        if len(a & b) >= threshold * len(a | b)
    ]
