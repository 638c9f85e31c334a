"""Count tokens under a unigram model using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of the distinct pre-tokens in a chunk of documents, computes the forward score once per node,
and reads each pre-token's count from its terminal node. No text is shuffled.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from latebird.llm.batches import (
    find_sorted,
    counts_to_offsets,
    ragged_range,
    ragged_sum,
    text_chunks,
)
from latebird.llm.tables import document_texts
from latebird.llm.words import piece_boundaries, distinct_pieces, text_bytes

# Each trie level has a fixed overhead, so the few pre-tokens over this many bytes are scored individually.
TRIE_DEPTH = 4096

_SPACE = ord(" ")
# A path's cost packs millionths of a nat into the high bits and its token count into the low bits,
# so ties favor fewer tokens.
_COST_UNIT = 1e-6
_COUNT_BITS = 16
_LONG_COUNT_BITS = 32
_FALLBACK_PENALTY = 10.0


class UnigramModel(NamedTuple):
    """A vocabulary as a byte trie: state i + 1 is reached by ``edges[i]`` = state * 256 + byte."""

    edges: np.ndarray
    # The cost of the piece ending at each state (-1 if none), and the byte fallback cost.
    costs: np.ndarray
    fallback: int

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> Self:
        """Build a model from piece log probabilities, with U+2581 or " " representing a space.

        A fallback byte is less likely than any piece.
        """

        def encode_cost(log_probability: float) -> int:
            return (round(-log_probability / _COST_UNIT) << _COUNT_BITS) + 1

        pieces = {
            k.replace("▁", " ").encode(): encode_cost(v)
            for k, v in log_probabilities.items()
        }
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        ordered = [b"", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        states = {prefix: state for state, prefix in enumerate(ordered)}
        return cls(
            np.array(
                [states[prefix[:-1]] << 8 | prefix[-1] for prefix in ordered[1:]],
                np.int64,
            ),
            np.array([pieces.get(prefix, -1) for prefix in ordered], np.int64),
            encode_cost(min(log_probabilities.values(), default=0) - _FALLBACK_PENALTY),
        )


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the non-special pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities directly. BPE models only rank their pieces, so the
    probabilities are derived from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each document.

    As in SentencePiece, each text gets a leading space, a pre-token is a run of spaces plus
    everything up to the next space, and bytes not covered by any piece become individual tokens.
    Counts are exact for pre-tokens of any length, such as whole texts in a script without spaces.

    Null and empty texts have no tokens. Ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, text_offsets = text_bytes(chunk["text"])
            is_space = data == _SPACE
            boundaries = piece_boundaries(
                is_space & ~np.roll(is_space, 1), text_offsets
            )
            distinct, inverse = distinct_pieces(data, boundaries)
            costs, token_counts = _best_segmentations(
                distinct, UnigramModel(*broadcast_model.value)
            )
            offsets = np.searchsorted(boundaries, text_offsets)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_pre_tokens": np.diff(offsets),
                "n_tokens": ragged_sum(token_counts[inverse], offsets),
                "log_probability": -ragged_sum(costs[inverse], offsets) * _COST_UNIT,
            }
            yield pa.record_batch(columns)

    normalized_text = concat(lit(" "), replace("text", lit("▁"), lit(" ")))
    texts = document_texts(docs).withColumn(
        "text", when(col("text") != "", normalized_text)
    )
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_pre_tokens long, n_tokens long, log_probability double",
    )


def _best_segmentations(pre_tokens: pa.Array, model: UnigramModel) -> np.ndarray:
    """Return a two-row array with the cost and token count of each pre-token's best segmentation."""
    fits_trie = pc.binary_length(pre_tokens).to_numpy() <= TRIE_DEPTH
    best = np.zeros((2, len(pre_tokens)), np.int64)
    best[:, fits_trie] = np.divmod(
        _terminal_costs(pre_tokens.filter(fits_trie), model), 2**_COUNT_BITS
    )
    for index in np.flatnonzero(~fits_trie):
        best[:, index] = _segment_long_pre_token(
            np.frombuffer(pre_tokens[index].as_py(), np.uint8), model
        )
    return best


def _terminal_costs(pre_tokens: pa.Array, model: UnigramModel) -> np.ndarray:
    """Return the cost of the best segmentation of each distinct, non-empty pre-token.

    The trie is built and scored one level at a time. Each node inherits its parent's active matches
    (a vocabulary state and the cost at the start of the piece), advances them by its byte, takes
    the cheapest complete match as its forward cost, and starts a new match at that cost.
    """
    data, offsets = text_bytes(pre_tokens)
    terminal_costs = np.zeros(len(pre_tokens), np.int64)
    pending = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
    cursors, ends, nodes = (
        offsets[pending],
        offsets[pending + 1],
        np.zeros(len(pending), np.int64),
    )
    forward_costs = np.zeros(1, np.int64)
    active_offsets = np.zeros(2, np.int64)
    active_states = pending[:0]
    active_costs = pending[:0]

    while len(pending):
        edge_keys = nodes << 8 | data[cursors]
        is_new = np.r_[True, edge_keys[1:] != edge_keys[:-1]]
        nodes, parents, labels = (
            np.cumsum(is_new) - 1,
            edge_keys[is_new] >> 8,
            edge_keys[is_new] & 255,
        )

        match_nodes, positions = ragged_range(np.diff(active_offsets)[parents] + 1)
        match_indices = active_offsets[parents][match_nodes] + positions
        states = np.where(positions > 0, np.r_[0, active_states][match_indices], 0)
        start_costs = np.where(
            positions > 0,
            np.r_[0, active_costs][match_indices],
            forward_costs[parents][match_nodes],
        )
        has_edge, edges = find_sorted(model.edges, states << 8 | labels[match_nodes])
        match_nodes = match_nodes[has_edge]
        active_states = edges + 1
        active_costs = start_costs[has_edge]
        active_offsets = counts_to_offsets(
            np.bincount(match_nodes, minlength=len(parents))
        )

        forward_costs = forward_costs[parents] + model.fallback
        piece_costs = model.costs[active_states]
        is_complete = piece_costs >= 0
        np.minimum.at(
            forward_costs,
            match_nodes[is_complete],
            (active_costs + piece_costs)[is_complete],
        )

        cursors = cursors + 1
        is_terminal = cursors == ends
        terminal_costs[pending[is_terminal]] = forward_costs[nodes[is_terminal]]
        pending, cursors, ends, nodes = (
            column[~is_terminal] for column in (pending, cursors, ends, nodes)
        )
    return terminal_costs


def _segment_long_pre_token(data: np.ndarray, model: UnigramModel) -> tuple[int, int]:
    """Return a long pre-token's cost and token count, storing only a window of forward costs."""
    forward_costs = {0: 0}
    for window_start in range(0, len(data), TRIE_DEPTH):
        forward_costs = {
            position: cost
            for position, cost in forward_costs.items()
            if position >= window_start
        }
        starts = np.arange(window_start, min(window_start + TRIE_DEPTH, len(data)))
        for start, end, cost in zip(*_match_pieces(starts, data, model).tolist()):
            total = forward_costs[start] + (cost << _LONG_COUNT_BITS) + 1
            if total <= forward_costs.get(end, total):
                forward_costs[end] = total
    return divmod(forward_costs[len(data)], 2**_LONG_COUNT_BITS)


def _match_pieces(
    starts: np.ndarray, data: np.ndarray, model: UnigramModel
) -> np.ndarray:
    """Find every piece or fallback byte that begins at ``starts``.

    Returns a three-row array of start, end and cost, sorted by start.
    """
    matches = [
        (starts, starts + 1, np.full(len(starts), model.fallback >> _COUNT_BITS))
    ]
    ends, states = starts, np.zeros_like(starts)
    while len(starts):
        edge_keys = np.where(
            ends < len(data), states << 8 | data.take(ends, mode="clip"), -1
        )
        has_edge, edges = find_sorted(model.edges, edge_keys)
        starts = starts[has_edge]
        ends = ends[has_edge] + 1
        states = edges + 1
        costs = model.costs[states] >> _COUNT_BITS
        matches.append(np.stack([starts, ends, costs])[:, costs >= 0])
    pieces = np.concatenate(matches, axis=1)
    return pieces[:, np.argsort(pieces[0])]
