"""Tests for the histograms and row blocks that tasks produce in a boosting pass."""

import pickle

import numpy as np
import pyarrow as pa

from latebird.models import histograms

SIZES = [13, 8, 25, 25, 52, 3, 3, 3, 6, 51, 51, 3, 52, 53, 40, 53, 21, 53]


def test_eight_node_histograms_are_exact_and_fit_one_write_buffer():
    rng = np.random.default_rng(3)
    bins = histograms.Bins(SIZES, {})
    values = rng.integers(0, SIZES, (1400, len(SIZES)))
    labels = rng.normal(size=1400)
    codes = np.zeros((len(bins.code_counts), len(labels)), int)
    for feature, (group, stride) in bins.places.items():
        codes[group] += stride * values[:, feature]
    masks = np.full((len(SIZES), max(SIZES)), 255, np.uint8)
    masks[1, :8] = 1 << np.arange(8)
    block = codes, labels, np.zeros(len(labels)), np.zeros(1)
    (sums,) = histograms.sum_residuals(bins, histograms.plain_labels, masks, [block])
    assert len(pickle.dumps(sums)) < 64 * 1024

    expected = np.zeros((8, *masks.shape), complex)
    for feature, column in enumerate(values.T):
        np.add.at(expected, (values[:, 1], feature, column), 2 * (labels + 1j))
    assert expected.imag.max() > np.iinfo(sums[1].dtype).max
    totals, counts, _ = histograms.merge(sums, sums)
    np.testing.assert_allclose(
        histograms.unpack_histograms(bins, totals, counts), expected, atol=1e-12
    )


def test_small_batches_are_coalesced_into_blocks_in_row_order():
    bins = histograms.Bins([10], {})
    batches = [
        pa.record_batch({"features": [[n]], "label": [-n]}) for n in np.arange(10.0)
    ]
    encoded = pa.Table.from_batches(bins.encode(iter(batches))).to_pylist()
    blocks = [bins.block(float, (*row.values(), False)) for row in encoded]
    assert [codes[0].tolist() for codes, *_ in blocks] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
    assert all((labels + codes[0] == 0).all() for codes, labels, *_ in blocks)
