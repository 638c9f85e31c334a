"""Detect benchmark contamination in training documents with spaced seeds, in pure Spark SQL.

A seed hashes only the token positions that a mask selects, so it still matches when a token at an
unselected position is substituted. Document seeds are joined with benchmark seeds, and each hit is
then verified by comparing the surrounding tokens.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from latebird.llm.tables import (
    document_texts,
    checkpoint_and_free_shuffles,
    exclude_documents,
)
from latebird.operators.joins import LookupTable

# Kana and the common ideographs are written without spaces, so they are tokenized per character.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_TOKEN_PATTERN = (
    rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]])++|[{_CJK_RANGES}]"
)
_BLOCK_TOKENS = 256
_HITS_PER_ROW = 2000


@dataclass(frozen=True)
class OverlapRule:
    """Contamination criterion: ``matches`` equal tokens within ``window`` aligned positions.

    The masks must be lossless: for any placement of substitutions within a window, at least one
    mask still matches. Lossy masks are rejected because they would cause false negatives. The
    defaults also detect every shared 13-gram.
    """

    matches: int = 13
    window: int = 16
    masks: tuple[str, ...] = ("110101111", "111100010011", "10001001101011")

    def __post_init__(self):
        if not 0 < self.matches <= self.window:
            raise ValueError("The number of matches must lie between 1 and the window")
        if not self.masks or not all(
            re.fullmatch("1(?:[01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError("Masks consist of 0 and 1, and begin and end with 1")
        if _can_evade(self.masks, self.window, self.window - self.matches):
            raise ValueError(
                f"The masks can miss {self.matches} equal tokens of {self.window}"
            )


def _can_evade(masks: tuple[str, ...], window: int, max_substitutions: int) -> bool:
    """Return whether ``max_substitutions`` can break every placement of every mask in a window.

    Uses dynamic programming over token positions. Each state is a bitmask of the most recent
    tokens (1 for a match), mapped to the fewest substitutions that reach it without a seed hit.
    """
    patterns = [int(mask, 2) for mask in masks]
    state_mask = 2 ** max(map(len, masks)) - 1
    states = {0: 0}
    for _ in range(window):
        next_states: dict[int, int] = {}
        for state, prev_cost in states.items():
            for bits, cost in (
                (2 * state & state_mask, prev_cost + 1),
                (2 * state & state_mask | 1, prev_cost),
            ):
                if cost <= max_substitutions and all(
                    bits & mask != mask for mask in patterns
                ):
                    next_states[bits] = min(cost, next_states.get(bits, cost))
        states = next_states
    return bool(states)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per matching alignment of a benchmark item (``item_id``, ``text``) and document.

    The output has ``doc_id``, ``item_id``, the document token range ``start`` to ``end``
    (exclusive), and ``n_matched`` and ``n_substituted`` within that range. Tokens are lowercased
    runs of letters and digits, so punctuation and whitespace are ignored.

    Texts that are null or have fewer than ``rule.matches`` tokens never match. Document ids are
    handled as in ``deduplicate_by_id``. Duplicate items count once, and items with a null id are
    still matched. Other columns are ignored. The result is empty if either input is empty.
    """
    return _compute_overlaps(document_texts(docs), benchmark, rule)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Aggregate ``find_overlaps`` per document: ``contaminated``, ``item_ids``, ``n_matched`` tokens."""
    texts = document_texts(docs)
    overlaps_by_doc = (
        _compute_overlaps(texts, benchmark, rule)
        .groupBy("doc_id")
        .agg(collect_set("item_id").alias("items"), F.sum("n_matched").alias("matched"))
    )
    return texts.join(overlaps_by_doc, "doc_id", "left").select(
        "doc_id",
        col("matched").isNotNull().alias("contaminated"),
        coalesce(sort_array("items"), array()).alias("item_ids"),
        zeroifnull("matched").alias("n_matched"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents reported by ``find_overlaps``, preserving all columns."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0)


def _generate_seeds(
    tokenized: DataFrame, id_col: str, masks: tuple[str, ...]
) -> DataFrame:
    """Return ``id_col``, ``position`` and ``seed`` for every mask at every position where it fits.

    Texts are first split into short overlapping blocks to avoid copying a long array to every row.
    """
    max_mask_len = max(map(len, masks))
    min_mask_len = min(map(len, masks))
    block_starts = sequence(
        lit(0), greatest(size("hashes") - 1, lit(0)), lit(_BLOCK_TOKENS)
    )

    def slice_block(start: Column) -> Column:
        token_hashes = F.slice("hashes", start + 1, _BLOCK_TOKENS + max_mask_len - 1)
        return struct(start.alias("base"), token_hashes.alias("block"))

    def compute_seed(mask_id: int, mask: str) -> Column:
        selected_hashes = (
            get("block", col("at") + i) for i, bit in enumerate(mask) if bit == "1"
        )
        return when(
            col("at") + len(mask) <= size("block"),
            xxhash64(lit(mask_id), *selected_hashes),
        )

    max_offset = least(size("block") - min_mask_len, lit(_BLOCK_TOKENS - 1))
    return (
        tokenized.select(
            id_col, transform("tokens", lambda x: xxhash64(x)).alias("hashes")
        )
        .select(id_col, inline(transform(block_starts, slice_block)))
        .withColumn("at", explode(sequence(lit(0), greatest(max_offset, lit(0)))))
        .withColumn(
            "seed",
            explode(
                array(
                    *(compute_seed(*indexed_mask) for indexed_mask in enumerate(masks))
                )
            ),
        )
        .filter(col("seed").isNotNull())
        .select(id_col, (col("base") + col("at")).alias("position"), "seed")
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = checkpoint_and_free_shuffles(
        benchmark.select("item_id", col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
        .select(
            xxhash64("item_id", "text").alias("item"),
            "item_id",
            _tokenize().alias("tokens"),
        )
    )
    item_seeds = _generate_seeds(items, "item", rule.masks).withColumnRenamed(
        "position", "item_position"
    )
    doc_seeds = _generate_seeds(
        texts.withColumn("tokens", _tokenize()), "doc_id", rule.masks
    )
    alignments = (
        LookupTable.of_aggregate(item_seeds, ["seed"])
        .attach(doc_seeds, "inner")
        .groupBy(
            "doc_id", "item", (col("position") - col("item_position")).alias("shift")
        )
        .agg(
            greatest(F.min("item_position") - rule.window, lit(0)).alias("first"),
            (F.max("item_position") + rule.window).alias("last"),
        )
    )
    candidates = _group_candidates(checkpoint_and_free_shuffles(alignments), items)
    return _verify_candidates(
        LookupTable.of_aggregate(candidates, ["doc_id"]).attach(texts, "inner"), rule
    )


def _group_candidates(alignments: DataFrame, items: DataFrame) -> DataFrame:
    """Collect ``hits`` per ``doc_id``, each with the item tokens ``expected`` at offset ``origin``.

    A document that is repetitive, or contains a phrase common to many items, can have an unbounded
    number of hits. These are hash-bucketed across rows to limit row size, and all are verified.
    """
    bucket_counts = alignments.groupBy("doc_id").agg(
        ceil(count("*") / _HITS_PER_ROW).alias("parts")
    )
    skewed_docs = LookupTable.of_aggregate(
        bucket_counts.filter("parts > 1"), ["doc_id"]
    )
    hit_context = struct(
        "item_id",
        (col("first") + col("shift")).alias("origin"),
        F.slice("tokens", col("first") + 1, col("last") - col("first")).alias(
            "expected"
        ),
    )
    return (
        LookupTable.of_table(items, ["item"])
        .attach(skewed_docs.attach(alignments), "inner")
        .groupBy("doc_id", pmod(xxhash64("item", "shift"), "parts"))
        .agg(collect_list(hit_context).alias("hits"))
        .select("doc_id", "hits")
    )


def _verify_candidates(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare the actual tokens of each alignment and keep those with enough matches in a window."""

    def compare_tokens(hit: Column) -> Column:
        def position_if_equal(token: Column, offset: Column) -> Column:
            return when(
                get("tokens", hit.origin + offset) == token, hit.origin + offset
            )

        matched_positions = array_compact(transform(hit.expected, position_if_equal))
        return struct(hit.item_id.alias("item_id"), matched_positions.alias("equal"))

    def rank_if_dense(position: Column, rank: Column) -> Column:
        return when(
            get("equal", rank + rule.matches - 1) - position < rule.window, rank
        )

    first_rank = array_min("dense")
    last_rank = array_max("dense") + rule.matches - 1
    return (
        candidates.withColumn("tokens", _tokenize())
        .select("doc_id", inline(transform("hits", compare_tokens)))
        .withColumn("dense", transform("equal", rank_if_dense))
        .filter(first_rank.isNotNull())
        .select(
            "doc_id",
            "item_id",
            get("equal", first_rank).alias("start"),
            (get("equal", last_rank) + 1).alias("end"),
            (last_rank - first_rank + 1).alias("n_matched"),
        )
        .withColumn("n_substituted", col("end") - col("start") - col("n_matched"))
    )
