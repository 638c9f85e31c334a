import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latebird.llm import jobs
from latebird.llm.statements import REPEATED_PASSAGES_SQL
from latebird.llm.substring_dedup import remove_repeats
from latebird.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    by_id,
    make_documents,
    replace_random_words,
    losing_executors,
    random_text,
    run_sql_on_documents,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows


def duplicate_positions(words_by_doc, width):
    seen, duplicates = set(), {}
    for doc_id, words in sorted(words_by_doc.items()):
        duplicates[doc_id] = set()
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in seen:
                duplicates[doc_id].update(range(start, start + width))
            seen.add(ngram)
    return duplicates


def brute_force_dedup(texts, width=20):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    expected = {}
    for doc_id, duplicates in duplicate_positions(words_by_doc, width).items():
        words = words_by_doc[doc_id]
        starts = sorted(pos for pos in duplicates if pos - 1 not in duplicates)
        ends = sorted(pos + 1 for pos in duplicates if pos + 1 not in duplicates)
        deduplicated = " ".join(
            word for pos, word in enumerate(words) if pos not in duplicates
        )
        expected[doc_id] = (
            len(words),
            len(duplicates),
            list(zip(starts, ends)),
            deduplicated,
        )
    return expected


@pytest.fixture(scope="module")
def texts():
    passage = random_text(1, 55)
    base = random_text(2, 300)
    docs = [
        f"{random_text(100 + n, n)}\n{passage}\t{random_text(200 + n, 2 * n)}"
        for n in range(60)
    ]
    docs += [replace_random_words(base, seed, seed) for seed in range(12)]
    docs += [
        None,
        "",
        "  ",
        random_text(3, 19),
        random_text(3, 19),
        random_text(4, 20),
        random_text(4, 20).upper(),
    ]
    docs += [
        random_text(4, 20),
        "la " * 20,
        "li " * 21,
        "lo lu " * 400,
        f"{random_text(5, 25)} x {random_text(5, 25)}",
    ]
    docs += [
        f"{random_text(6, 20_000)} {base} {random_text(6, 500)}",
        "z" * 100_000,
        random_text(7, 900, vocabulary=2),
    ]
    return {(i * 37) % 101 - 30: text for i, text in enumerate(docs)}


def test_broadcast_automata_match_brute_force(spark, texts):
    assert by_id(
        remove_repeats(make_documents(spark, with_edge_case_rows(texts)))
    ) == brute_force_dedup(texts)


def test_many_shards_without_broadcast_match_brute_force(spark, texts, as_if_large):
    actual = remove_repeats(
        make_documents(spark, texts), 12, segment_words=7, shard_words=400
    )
    assert by_id(actual) == brute_force_dedup(texts, 12)


def test_job_matches_reference_sql_despite_executor_loss(spark, small_data):
    expected = run_sql_on_documents(small_data, REPEATED_PASSAGES_SQL)
    with losing_executors(spark):
        assert_same_rows(jobs.repeated_passages(spark, small_data), expected)


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)),
    st.integers(1, 5),
)
def test_automaton_finds_exactly_the_repeated_ngrams(texts, width):
    passages = [((doc_id, 0), words) for doc_id, words in enumerate(texts)]
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.of(passages).to_bytes())
    actual = {
        position[0]: {
            i
            for span in automaton.repeats(position, words, width)
            for i in range(*span)
        }
        for position, words in passages
    }
    assert actual == duplicate_positions(dict(enumerate(texts)), width)
