"""Vectorized word splitting and n-gram hashing for Arrow text columns."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from latebird.llm.batches import counts_to_offsets, ragged_range, ragged_sum

# Byte class lookup table: 0 for ASCII whitespace, 1 for all other bytes.
NON_WHITESPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words stored as byte spans of ``data``. ``offsets[i]`` indexes the first word of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def piece_boundaries(is_start: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return piece offsets, splitting at each byte flagged in ``is_start`` and between texts."""
    is_boundary = np.append(is_start, True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def distinct_pieces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the byte strings between ``offsets``. Return the dictionary and indices."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, class_table: np.ndarray = NON_WHITESPACE) -> Words:
    """Split texts into runs of bytes of the same class, dropping runs of class 0."""
    data, text_offsets = text_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    run_offsets = piece_boundaries(
        byte_classes != np.roll(byte_classes, 1), text_offsets
    )
    word_indices = np.flatnonzero(byte_classes[run_offsets[:-1]] > 0)
    starts = run_offsets[word_indices]
    return Words(
        data,
        starts,
        run_offsets[word_indices + 1],
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash for each consecutive sequence in ``values``."""
    positions = ragged_range(lengths)[1].view(np.uint64) + np.uint64(1)
    return ragged_sum(
        mix64(values + positions * _GOLDEN_GAMMA), counts_to_offsets(lengths)
    )


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(words.data), "<u8", padded, strides=(1,))

    def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

    lengths = words.ends - words.starts
    hashes = (
        read_chunks(words.starts, words.ends) + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices, positions = ragged_range(tail_counts)
    tail_chunks = read_chunks(
        words.starts[long_words][word_indices] + 8 * (positions + 1),
        words.ends[long_words][word_indices],
    )
    hashes[long_words] ^= hash_sequences(tail_chunks, tail_counts)
    return mix64(hashes)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position of each ``width``-word n-gram in each text."""
    ngram_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for shift in range(1, width):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    text_indices, starts = ragged_range(np.maximum(np.diff(offsets) - width + 1, 0))
    return mix64(ngram_hashes[offsets[text_indices] + starts]), text_indices, starts
