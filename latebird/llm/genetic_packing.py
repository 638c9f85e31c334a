"""Per-island grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

Items are represented by their ``sizes`` in descending order. A packing is an array of each item's
bin id, with bins numbered consecutively from 0.
"""

from collections import defaultdict

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 12
_ELIMINATED_BINS = 4


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return Martello and Toth's L2 lower bound on the number of bins."""
    size_counts = np.bincount(sizes, minlength=capacity + 1)
    cum_counts = np.cumsum(size_counts)
    cum_sizes = np.cumsum(size_counts * np.arange(capacity + 1))
    thresholds = np.arange(1, capacity // 2 + 1)
    dedicated_bins = cum_counts[-1] - cum_counts[capacity - thresholds]
    shared_bins = -(
        (cum_sizes[thresholds - 1] - cum_sizes[capacity - thresholds]) // capacity
    )
    return int(
        (dedicated_bins + shared_bins).max(
            initial=cum_counts[-1] - cum_counts[capacity // 2]
        )
    )


def fitness_key(packing: np.ndarray, sizes: np.ndarray) -> tuple[int, float]:
    """Return a key to minimise: fewer bins, then fuller bins, which make the rest easier to empty."""
    loads = np.bincount(packing, sizes)
    return len(loads), -float(np.square(loads).sum())


def best_fit(
    packing: np.ndarray, sizes: np.ndarray, order: np.ndarray, capacity: int
) -> np.ndarray:
    """Assign each unplaced item listed in ``order`` to the fullest bin that can hold it."""
    is_placed = packing != _UNPLACED
    residuals = capacity - np.bincount(packing[is_placed], sizes[is_placed]).astype(
        np.int64
    )
    open_bins = np.flatnonzero(
        (residuals >= sizes[order].min(initial=capacity)) & (residuals < capacity)
    )
    bins_by_residual = defaultdict(list)
    for bin_id, residual in zip(open_bins.tolist(), residuals[open_bins].tolist()):
        bins_by_residual[residual].append(bin_id)
    # Bit r is set while some bin has a residual capacity of exactly r tokens.
    residual_bits = sum(1 << residual for residual in bins_by_residual)
    next_bin_id = len(residuals)
    assignments = []
    for size in sizes[order].tolist():
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, bin_id, next_bin_id = capacity, next_bin_id, next_bin_id + 1
        assignments.append(bin_id)
        bins_by_residual[residual - size].append(bin_id)
        residual_bits |= 1 << residual - size
    packing = packing.copy()
    packing[order] = assignments
    return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def initialize_population(
    sizes: np.ndarray, capacity: int, population_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Create one best-fit-decreasing packing, plus random packings that start from exact fits."""
    population = []
    for i in range(population_size):
        packing = (
            _pack_exact_fits(sizes, capacity, rng)
            if i
            else np.full(len(sizes), _UNPLACED)
        )
        population.append(
            best_fit(packing, sizes, np.flatnonzero(packing == _UNPLACED), capacity)
        )
    return population


def _pack_exact_fits(
    sizes: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """Pack each item, largest first, with another item or a random pair that fills the bin exactly."""
    packing = np.full(len(sizes), _UNPLACED)
    size_counts = np.bincount(sizes, minlength=capacity + 1)
    unplaced_by_size = defaultdict(list)
    for item, size in enumerate(sizes.tolist()):
        unplaced_by_size[size].append(item)
    bin_id = 0
    for size in list(unplaced_by_size):
        residual = capacity - size
        while size_counts[size]:
            size_counts[size] -= 1
            filler_sizes = (
                [residual]
                if size_counts[residual]
                else _random_pair(size_counts, residual, rng)
            )
            if not filler_sizes:
                size_counts[size] += 1
                break
            for filler_size in filler_sizes:
                size_counts[filler_size] -= 1
            for item_size in (size, *filler_sizes):
                packing[unplaced_by_size[item_size].pop()] = bin_id
            bin_id += 1
    return packing


def _random_pair(
    size_counts: np.ndarray, total: int, rng: np.random.Generator
) -> list[int]:
    """Sample two available sizes that sum to ``total``, weighted by count, or return an empty list."""
    pair_counts = size_counts[: total + 1] * size_counts[total::-1]
    if total % 2 == 0:
        pair_counts[total // 2] -= size_counts[total // 2]
    cum_counts = pair_counts.cumsum()
    if not cum_counts[-1]:
        return []
    first_size = int(cum_counts.searchsorted(rng.random() * cum_counts[-1], "right"))
    return [first_size, total - first_size]


def create_offspring(
    recipient: np.ndarray,
    donor: np.ndarray,
    sizes: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Cross over two packings by injecting well-filled ``donor`` bins into ``recipient``.

    Donor bins holding the recipient's worst-packed items are preferred. Recipient bins that now
    contain duplicates are eliminated, and mutation eliminates a few underfilled bins as well. The
    remaining items of those bins are reinserted with best fit decreasing.
    """

    def sample_bins(weights: np.ndarray, max_bins: int) -> np.ndarray:
        candidates = np.flatnonzero(weights > 0)
        sampling_keys = rng.exponential(size=len(candidates)) / weights[candidates]
        is_sampled = np.zeros(len(weights), bool)
        is_sampled[
            candidates[np.argsort(sampling_keys)[: rng.integers(1, max_bins + 1)]]
        ] = True
        return is_sampled

    recipient_slack, donor_slack = (
        capacity - np.bincount(packing, sizes) for packing in (recipient, donor)
    )
    is_well_filled = donor_slack <= np.median(donor_slack)
    is_injected = sample_bins(
        is_well_filled * np.bincount(donor, recipient_slack[recipient]), _INJECTED_BINS
    )[donor]
    is_eliminated = sample_bins(np.square(recipient_slack), _ELIMINATED_BINS)
    is_eliminated[recipient[is_injected]] = True

    child = np.where(is_eliminated[recipient], _UNPLACED, recipient)
    child[is_injected] = len(recipient_slack) + donor[is_injected]
    return best_fit(child, sizes, np.flatnonzero(child == _UNPLACED), capacity)


def evolve(
    population: list[np.ndarray],
    sizes: np.ndarray,
    capacity: int,
    n_offspring: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Evolve the population for up to ``n_offspring`` children and return it sorted best first.

    Stops early once a packing reaches the lower bound. A child replaces the worst packing if it is
    fitter and no other packing has the same fitness.
    """
    packings_by_fitness = {
        fitness_key(packing, sizes): packing for packing in population
    }
    min_bins = lower_bound(sizes, capacity)
    for _ in range(n_offspring):
        ranked_keys = sorted(packings_by_fitness)
        if ranked_keys[0][0] == min_bins:
            break
        recipient = packings_by_fitness[
            ranked_keys[rng.integers(len(ranked_keys), size=2).min()]
        ]
        donor = packings_by_fitness[ranked_keys[rng.integers(len(ranked_keys))]]
        child = create_offspring(recipient, donor, sizes, capacity, rng)
        packings_by_fitness.setdefault(fitness_key(child, sizes), child)
        if len(packings_by_fitness) > len(population):
            del packings_by_fitness[max(packings_by_fitness)]
    return [packings_by_fitness[key] for key in sorted(packings_by_fitness)]
