"""Vectorized tokenization of Arrow text columns using a ``tokenizers`` vocabulary."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from latebird.llm.batches import counts_to_offsets
from latebird.llm.words import piece_boundaries, distinct_pieces, text_bytes

# Pre-tokenization regex and printable byte values used by byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))

_SPACE = ord(" ")
_MAX_JOINED_WORD_BYTES = 1000


class ByteLevelEncoder:
    """Byte-level BPE encoder that produces the same token IDs as ``tokenizers``, much faster.

    No token crosses from a non-whitespace character to a space, so texts are split at those
    boundaries and each distinct word is encoded once. Most words are batched into a single
    ``tiktoken`` call. The rest are encoded individually, using ``tokenizers`` for very long words.
    Special tokens in the input are treated as ordinary text.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_supported
        ):
            raise ValueError(
                "Only byte-level BPE without a normaliser or prefix space is supported"
            )
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        unicode_to_byte = dict(enumerate(non_printable, 256))
        added_token_ids = {token["id"] for token in config["added_tokens"]}
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if rank not in added_token_ids
        }
        self._fast = tiktoken.Encoding(
            "", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = text_bytes(texts)
        space_positions = np.flatnonzero(data == _SPACE)
        is_start = np.zeros(len(data), bool)
        is_start[space_positions[_follows_non_whitespace(data, space_positions)]] = True
        word_offsets = piece_boundaries(is_start, text_offsets)
        distinct_words, word_indices = distinct_pieces(data, word_offsets)
        token_ids, starts, counts = self._encode_words(distinct_words)

        counts = counts[word_indices]
        token_offsets = counts_to_offsets(counts)
        token_indices = np.repeat(starts[word_indices] - token_offsets[:-1], counts)
        token_indices += np.arange(len(token_indices))
        return (
            token_ids[token_indices],
            token_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, plus each word's start offset and token count."""
        data, word_offsets = text_bytes(words)
        lengths = np.diff(word_offsets)
        is_batchable = (data[word_offsets[:-1]] == _SPACE) & _follows_non_whitespace(
            data, word_offsets[1:]
        )
        is_batchable &= lengths <= _MAX_JOINED_WORD_BYTES

        batch_text = data[np.repeat(is_batchable, lengths)].tobytes().decode()
        batch_ids = self._fast.encode_to_numpy(batch_text, disallowed_special=())
        batch_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[batch_ids]),
            counts_to_offsets(lengths[is_batchable]),
        )
        fallback_ids = [
            np.array(self._encode_one(word), np.uint32)
            for word in words.filter(~is_batchable).to_pylist()
        ]
        counts = np.r_[
            np.diff(batch_offsets), np.array(list(map(len, fallback_ids)), np.int64)
        ]
        inverse_order = np.argsort(
            np.argsort(~is_batchable, kind="stable"), kind="stable"
        )
        return (
            np.concatenate([batch_ids, *fallback_ids]),
            counts_to_offsets(counts)[inverse_order],
            counts[inverse_order],
        )

    def _encode_one(self, word: bytes) -> list[int]:
        """Encode a single word, falling back to ``tokenizers`` if it is very long.

        The ``tiktoken`` regex engine overflows on very long runs of one character class.
        """
        if len(word) <= _MAX_JOINED_WORD_BYTES:
            return self._fast.encode_ordinary(word.decode())
        return self._general.encode(word.decode(), add_special_tokens=False).ids


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace.

    Non-ASCII whitespace only uses the UTF-8 lead bytes C2 and E1 to E3.
    """
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    return np.where(
        last < 0x80, last > _SPACE, (second_last >= 0xC3) | (third_last >= 0xE4)
    )
