"""Exact Jaccard similarity self-join on word shingle sets, using a prefix tree.

All sets form one trie, ordered by descending shingle frequency so that boilerplate and
near-duplicates share paths. The trie is split into shards of bounded size. Each set probes its own
shard, and other shards only if they pass the prefix filter: two similar sets must share one of
their rarest shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from latebird.llm.batches import run_boundaries
from latebird.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    summarise_links,
    with_components,
)
from latebird.llm.set_trie import SetTrie
from latebird.llm.shingle_sets import DIGEST_COLUMNS, build_ordered_sets
from latebird.llm.tables import (
    document_texts,
    checkpoint_and_free_shuffles,
    exclude_documents,
)
from latebird.operators.joins import LookupTable, salted_join
from latebird.operators.ordering import running_totals

_MAX_PENDING_LINKS = 1_000_000
_GROUP_KEYS = ("shard", "party", "guest")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    shard_tokens: int = 500_000,
    party_size: int = 2000,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id in its connected component) and, with ``count_links``, ``n_links`` (the number of other
    documents linked to it directly).

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words
    forms a single shingle; a text that is null or has no words matches nothing. Ids are handled as
    in ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result.

    Identical sets are deduplicated before the join. Counting links enumerates every linked pair of
    distinct sets, although the pairs are not emitted. Without the count, sets already known to be
    connected are not compared, so the cost of a large near-duplicate cluster is linear in its size.
    Each task holds a shard of ``shard_tokens`` tokens and receives about ``party_size`` probe sets;
    neither setting affects the result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1] and shingles need at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    documents, sets, paths = build_ordered_sets(document_texts(docs), width, ratio)
    trie = _assign_shards(paths, shard_tokens)
    links = (_find_all_links if count_links else _find_connecting_links)(
        trie, ratio, party_size
    )

    components = checkpoint_and_free_shuffles(
        with_components(sets, links).select(*DIGEST_COLUMNS, "component_id", "n_links")
    )
    result = salted_join(documents, components, DIGEST_COLUMNS, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` cluster, with all columns."""
    clusters = jaccard_join(docs, width, threshold, count_links=False)
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def _assign_shards(paths: DataFrame, shard_tokens: int) -> DataFrame:
    """Add a ``shard`` column. Paths sort on tokens at depths 0, 1, 3, 7... to keep keys short."""
    exponents = sequence(lit(0), floor(log2(size("path"))))
    sort_key = transform(
        exponents, lambda power: get("path", (F.pow(2, power) - 1).cast("int"))
    )
    keys = checkpoint_and_free_shuffles(
        paths.select("node", sort_key.alias("outline"), size("path").alias("tokens"))
    )
    shards = running_totals(keys, [], ["outline", "node"], ["tokens"]).select(
        "node",
        floor((col("tokens_running") - col("tokens")) / shard_tokens).alias("shard"),
    )
    return checkpoint_and_free_shuffles(paths.join(shards.hint("shuffle_hash"), "node"))


def _prefix_filter_tokens(trie: DataFrame, ratio: Fraction) -> DataFrame:
    """Explode each set's rarest tokens into ``token`` rows; any match must share at least one.

    The overlap of two sets is bounded by the depth of their rarest shared token. ``largest`` is
    the resulting upper bound on the size of a match whose rarest shared token is this one.
    """
    num, denom = ratio.as_integer_ratio()
    min_overlap = f"int((size * {num} + {denom - 1}) div {denom})"
    tokens = posexplode(F.slice("path", expr(min_overlap), size("path"))).alias(
        "place", "token"
    )
    max_match_size = expr(f"({min_overlap} + place) * {num + denom}L div {num} - size")
    return (
        trie.select("*", tokens)
        .withColumn("largest", max_match_size)
        .drop("path", "copies", "place")
    )


def _index_shards_by_token(prefix_tokens: DataFrame) -> DataFrame:
    """Build an inverted index from ``token`` to ``target`` shard and its ``smallest`` set size."""
    per_shard = prefix_tokens.groupBy("token", col("shard").alias("target"))
    return per_shard.agg(F.min("size").alias("smallest"))


def _find_all_links(trie: DataFrame, ratio: Fraction, party_size: int) -> DataFrame:
    """Find every link exactly once by probing each set against its own shard and later shards."""
    prefix_tokens = _prefix_filter_tokens(trie, ratio)
    shard_index = _index_shards_by_token(prefix_tokens)
    first_shards = shard_index.groupBy("token").agg(F.min("target").alias("first"))
    later_shards = checkpoint_and_free_shuffles(
        shard_index.join(first_shards, "token").filter("target > first").drop("first")
    )
    candidates = prefix_tokens.join(later_shards, "token").filter(
        "target > shard AND smallest <= largest"
    )
    return _probe_shards(trie, candidates, ratio, party_size, at_home=True)


def _find_connecting_links(
    trie: DataFrame, ratio: Fraction, party_size: int
) -> DataFrame:
    """Find enough links to produce the same connected components as the full link set.

    Each set first probes its own shard and the earliest shard that shares a prefix token, which
    connects most of each cluster. Any missing link joins two components that share a token, so one
    of its endpoints lies outside that token's largest component. In a second pass, only those sets
    probe all of the token's shards.
    """
    prefix_tokens = _prefix_filter_tokens(trie, ratio)
    shard_ranges = prefix_tokens.groupBy("token").agg(
        F.min("shard").alias("first"), F.max("shard").alias("last")
    )
    earliest_targets = (
        prefix_tokens.join(
            checkpoint_and_free_shuffles(shard_ranges.filter("first < last")), "token"
        )
        .filter("first < shard")
        .groupBy("node")
        .agg(F.min("first").alias("target"))
    )
    initial_links = _probe_shards(
        trie, earliest_targets, ratio, party_size, at_home=True
    )

    components = connected_components(initial_links)
    labelled = trie.join(components.hint("shuffle_hash"), "node", "left")
    prefix_tokens = _prefix_filter_tokens(
        labelled.withColumn("component_id", coalesce("component_id", "node")), ratio
    )
    cross_component_tokens = (
        prefix_tokens.groupBy("token", "component_id")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "component_id")).alias("main"),
            count("*").alias("sides"),
        )
        .filter("sides > 1")
    )
    prefix_tokens = checkpoint_and_free_shuffles(
        prefix_tokens.join(
            checkpoint_and_free_shuffles(cross_component_tokens), "token"
        )
    )
    outside_largest_component = prefix_tokens.filter(
        "component_id != main.component_id"
    )
    candidates = outside_largest_component.join(
        checkpoint_and_free_shuffles(_index_shards_by_token(prefix_tokens)), "token"
    ).filter("smallest <= largest")
    known_links = components.select(
        "node", col("component_id").alias("root"), lit(0).alias("links")
    )
    return _probe_shards(
        trie, candidates, ratio, party_size, at_home=False
    ).unionByName(known_links)


def _probe_shards(
    trie: DataFrame,
    candidates: DataFrame,
    ratio: Fraction,
    party_size: int,
    at_home: bool,
) -> DataFrame:
    """Probe each candidate node against its ``target`` shard and summarise the links found.

    To handle skew, probes are salted into groups of about ``party_size`` and the shard is
    replicated for each group, so a hot shard is searched by many tasks. With ``at_home``, each
    shard is also self-joined.
    """
    routes = checkpoint_and_free_shuffles(
        candidates.select("node", col("target").alias("shard")).distinct()
    )
    salt_counts = routes.groupBy("shard").agg(
        ceil(count("*") / party_size).alias("parties")
    )
    salt_counts = LookupTable.of_aggregate(salt_counts, ["shard"])
    routes = salt_counts.attach(routes).withColumn(
        "party", pmod(xxhash64("node"), "parties")
    )
    probe_side = trie.drop("shard").join(routes.hint("shuffle_hash"), "node")
    salts = explode(sequence(lit(0), coalesce("parties", lit(1)) - 1))
    build_side = salt_counts.attach(trie, "left" if at_home else "inner").withColumn(
        "party", salts
    )

    rows = build_side.withColumn("guest", lit(0)).unionByName(
        probe_side.withColumn("guest", lit(1))
    )
    grouped = rows.repartition("shard", "party").sortWithinPartitions(
        *_GROUP_KEYS, "path"
    )
    return checkpoint_and_free_shuffles(
        grouped.mapInArrow(
            partial(_probe_shard_batches, ratio=ratio, at_home=at_home),
            LINK_SUMMARY_SCHEMA,
        )
    )


def _probe_shard_batches(
    batches: Iterator[pa.RecordBatch], ratio: Fraction, at_home: bool
) -> Iterator[pa.RecordBatch]:
    """Build each shard's trie from its leading build-side rows, then stream probes against it."""
    for (_, salt, is_probe), group_batches in groupby(
        _split_by_group(batches), key=_get_group_key
    ):
        if not is_probe:
            members = pa.concat_batches(list(group_batches))
            trie = SetTrie(_get_paths(members), members["size"].to_numpy())
            group_batches = [members] if at_home and salt == 0 else []
        for probes in group_batches:
            yield from _probe_trie(trie, members, probes, ratio)


def _get_group_key(rows: pa.RecordBatch) -> tuple[int, ...]:
    return tuple(rows[name][0].as_py() for name in _GROUP_KEYS)


def _split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the group key changes."""
    for batch in batches:
        boundaries = reduce(
            np.union1d, (run_boundaries(batch[name].to_numpy()) for name in _GROUP_KEYS)
        )
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)


def _get_paths(rows: pa.RecordBatch) -> np.ndarray:
    return rows["path"].to_numpy(zero_copy_only=False)


def _probe_trie(
    trie: SetTrie, members: pa.RecordBatch, probes: pa.RecordBatch, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    sides = [members] if probes is members else [members, probes]
    ids, copies = (
        np.concatenate([side[name] for side in sides]) for name in ("node", "copies")
    )
    sources, targets, n_pending = [], [], 0
    for member, matches in trie.similar(
        _get_paths(probes), probes["size"].to_numpy(), ratio
    ):
        matches = matches + (len(ids) - len(probes))
        targets.append(matches[matches > member])
        sources.append(np.full(len(targets[-1]), member))
        n_pending += len(targets[-1])
        if n_pending >= _MAX_PENDING_LINKS:
            yield summarise_links(
                ids, copies, np.concatenate(sources), np.concatenate(targets)
            )
            sources, targets, n_pending = [], [], 0
    if n_pending:
        yield summarise_links(
            ids, copies, np.concatenate(sources), np.concatenate(targets)
        )
