import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latebird.llm import jobs
from latebird.llm.genetic_packing import (
    evolve,
    initialize_population,
    lower_bound,
    create_offspring,
    fitness_key,
)
from latebird.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from latebird.llm.tables import tokenizer_path
from latebird.llm.token_ids import ByteLevelEncoder
from tests.llm.corpus import (
    make_documents,
    random_text,
    read_table_rows,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return ByteLevelEncoder(Path(vocabulary).read_text("utf-8"))


def checked_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting its pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    lengths = []
    for sequence in sequences.values():
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert offsets == [piece.offset for piece in sequence] and length <= capacity
        lengths.append(length)
    return lengths


edge_case_fragments = st.sampled_from(
    [*" \n\t\x1c\x85\xa0 　aé語😀1.'", "  ", "'s", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(st.none() | st.lists(edge_case_fragments).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, plain_ids):
    texts = dict(enumerate([random_text(n, n % 50) for n in range(1, 300)]))
    texts |= {
        -1: None,
        -2: "",
        -3: " a" * 63,
        -4: " a" * 64,
        -5: "=" * 300_000,
        -6: random_text(0, 3000),
    }
    pieces = chunk_documents(
        make_documents(spark, with_edge_case_rows(texts)), vocabulary, 64, end_id=2
    )
    config = EvolutionConfig(pool_pieces=100)
    packed = pack_pieces(pieces, 64, config)
    rows = sorted(packed.collect())
    restored = defaultdict(list)
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored == {doc_id: [*plain_ids(text), 2] for doc_id, text in texts.items()}
    assert len(checked_sequence_lengths(rows, 64)) == len(sequences)
    repacked = pack_pieces(pieces.repartition(5), 64, config).filter("length < 64")
    assert sorted(repacked.collect()) == [row for row in rows if row.length < 64]


def test_job_packs_close_to_the_lower_bound(spark, medium_data, plain_ids):
    rows = jobs.packed_sequences(spark, medium_data).collect()
    lengths = np.array([row.length for row in rows])
    assert len(checked_sequence_lengths(rows, 1024)) <= 1.005 * lower_bound(
        lengths, 1024
    )
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_data, "documents")
    }
    for row in rows[::20]:
        ids = np.array([*plain_ids(texts[row.doc_id]), 2], "<u4")[row.start :][
            : row.length
        ]
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())


def test_evolution_improves_on_best_fit_and_initial_population():
    rng = np.random.default_rng(0)
    sizes = -np.sort(-rng.integers(200, 520, 300))
    population = initialize_population(sizes, 1000, 4, rng)
    child = create_offspring(population[0], population[1], sizes, 1000, rng)
    best = evolve(population, sizes, 1000, 400, rng)[0]
    assert max(np.bincount(packing, sizes).max() for packing in (child, best)) <= 1000
    assert (
        lower_bound(sizes, 1000)
        <= fitness_key(best, sizes)[0]
        < fitness_key(population[0], sizes)[0]
    )
    assert fitness_key(best, sizes) < min(
        fitness_key(packing, sizes) for packing in population
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_plan(make_documents(spark, [])).collect() == []
    pieces = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 8)
