import math

import numpy as np
import pytest

from latebird.llm import jobs
from latebird.llm.embedding_dedup import PivotIndex, near_duplicate_vectors
from tests.llm.corpus import (
    by_id,
    connected_component_ids,
    losing_executors,
    read_table_rows,
    with_conflicting_columns,
)


def make_embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df.coalesce(2))


def brute_force_duplicate_matrix(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(normalized), dtype=bool)
    )


@pytest.fixture(scope="module")
def cloud():
    """Return embedding rows and their brute-force near-duplicate neighbors.

    Pairs fall on both sides of the similarity threshold, and a third of the rows form one dense
    cluster.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 64))
    perturbed = base_vectors + rng.normal(size=base_vectors.shape) * rng.uniform(
        0.15, 0.23, (600, 1)
    )
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(600, 64))
    vectors = np.r_[base_vectors, perturbed, cluster]
    labels = np.r_[np.arange(1200) % 3, np.zeros(600, int)]
    adjacency_matrix = brute_force_duplicate_matrix(vectors, labels)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return rows, {
        i: np.flatnonzero(row).tolist() for i, row in enumerate(adjacency_matrix)
    }


@pytest.mark.parametrize(
    "index", [PivotIndex(block=100), PivotIndex(posted=5, key_length=2)]
)
def test_recall_against_brute_force(spark, cloud, index):
    rows, neighbors = cloud
    actual = by_id(near_duplicate_vectors(make_embeddings(spark, rows), index=index))
    component_ids = connected_component_ids(neighbors)
    for i, (degree, component, is_kept) in actual.items():
        assert degree <= len(neighbors[i])
        assert (component, is_kept) == (
            (component_ids[i], component_ids[i] == i) if degree else (i, True)
        )
    for ids in (range(1200), range(1200, 1800)):
        assert (
            sum(actual[i][0] for i in ids)
            >= 0.97 * sum(len(neighbors[i]) for i in ids)
            > 0
        )


def test_handles_edge_case_vectors_with_executor_loss(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [1e300, 1.8e299], 1),
        (4, [1.0, 0.36], 1),
    ]
    rows += [(5, [1.0, 0.0], 2), (6, [1.0, 0.0], None), (7, [1.0, 0.0], None)]
    rows += [(8, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (1, [1.0, 0.0], 1)]
    singletons = {i: (0, i, True) for i in [5, 6, 7, 8, *range(100, 112)]}
    connected = {1: (2, 1, True), 2: (2, 1, False), 3: (3, 1, False), 4: (1, 1, False)}
    with losing_executors(spark):
        assert (
            by_id(near_duplicate_vectors(make_embeddings(spark, rows)))
            == singletons | connected
        )


def test_job_recall_on_sample_embeddings(spark, medium_data):
    rows = read_table_rows(medium_data, "embeddings")
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    exact_degrees = brute_force_duplicate_matrix(vectors, labels).sum(1)
    actual = by_id(jobs.embedding_duplicates(spark, medium_data))
    degrees = np.array([actual[row["vec_id"]][0] for row in rows])
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.97 * exact_degrees.sum()


def test_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [])).collect() == []
