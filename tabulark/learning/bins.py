"""Feature binning, which reduces split finding to scanning one fixed-size histogram."""

from itertools import accumulate, pairwise

import numpy as np

_MAX_BUNDLE_CELLS = 256


class Bins:
    """Bins for all features, numbered with a single global index.

    A feature with at most ``max_bins`` distinct values gets one bin per value, however rare; others get quantile bins.
    Bin ``i`` belongs to ``feature[i]`` and has the inclusive upper bound ``upper[i]``. A feature's last bin extends to
    infinity, so splitting after it sends all rows to the same side.
    """

    def __init__(self, features: np.ndarray, max_bins: int):
        cuts = [_cut_points(values, max_bins) for values in features.T]
        sizes = [len(points) + 1 for points in cuts]
        self.upper = np.concatenate([np.append(points, np.inf) for points in cuts])
        self.feature = np.repeat(np.arange(len(cuts)), sizes)
        self._slices = [
            slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))
        ]

    def __len__(self) -> int:
        return len(self.upper)

    def locate(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        bins = [
            slc.start + np.searchsorted(self.upper[slc], values)
            for slc, values in zip(self._slices, features.T)
        ]
        return np.array(bins, dtype=np.min_scalar_type(len(self)))

    def holding(self, feature: int, value: float) -> int:
        """Return the bin index of a single feature value."""
        slc = self._slices[feature]
        return slc.start + int(np.searchsorted(self.upper[slc], value))

    def split_sums(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right sums of a split after each bin, for each row of ``histograms``."""
        left_sums = np.empty_like(histograms)
        for slc in self._slices:
            np.cumsum(histograms[:, slc], axis=1, out=left_sums[:, slc])
        return left_sums, left_sums[:, -1:] - left_sums


class BinnedRows:
    """Pre-binned rows for repeated histogram aggregation. ``row_bins`` holds the output of :meth:`Bins.locate`.

    Adjacent low-cardinality features, such as indicators, are bundled, with one cell per combination of their bins.
    Each row is then accumulated once per bundle, and the cell totals are summed into per-bin totals.
    """

    def __init__(self, bins: Bins, features: np.ndarray):
        self.row_bins = bins.locate(features)
        sizes = np.bincount(bins.feature)
        bundles = []
        for feature, size in enumerate(sizes):
            if not bundles or sizes[bundles[-1]].prod() * size > _MAX_BUNDLE_CELLS:
                bundles.append([])
            bundles[-1].append(feature)
        self.row_cells = []
        self._n_cells = 0
        cells_by_bin = []
        for bundle in bundles:
            cells, row_cell_ids, stride = (
                np.arange(sizes[bundle].prod()),
                self._n_cells,
                1,
            )
            for feature, size in zip(bundle, sizes[bundle]):
                row_cell_ids = row_cell_ids + stride * (
                    self.row_bins[feature].astype(np.intp) - len(cells_by_bin)
                )
                cells_by_bin += [
                    self._n_cells + cells[cells // stride % size == index]
                    for index in range(size)
                ]
                stride *= size
            self._n_cells += len(cells)
            self.row_cells.append(
                row_cell_ids.astype(np.min_scalar_type(self._n_cells))
            )
        self._members = np.concatenate(cells_by_bin)
        self._starts = np.cumsum([0, *map(len, cells_by_bin[:-1])])

    def histograms(
        self,
        row_indices: np.ndarray,
        values: np.ndarray,
        groups: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Sum ``values`` by group and bin for the rows in ``row_indices``."""
        cell_sums = np.zeros((n_groups, self._n_cells), values.dtype)
        group_offsets = groups * self._n_cells
        for row_cell_ids in self.row_cells:
            np.add.at(
                cell_sums.reshape(-1),
                group_offsets + row_cell_ids.take(row_indices),
                values,
            )
        if len(self.row_cells) == len(self.row_bins):
            return cell_sums
        return np.add.reduceat(
            cell_sums.take(self._members, axis=1), self._starts, axis=1
        )


def split_midpoints(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a threshold separating each ``low``/``high`` pair, even for adjacent or very large doubles."""
    midpoints = low / 2 + high / 2
    return np.where((low <= midpoints) & (midpoints < high), midpoints, low)


def _cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = split_midpoints(distinct[:-1], distinct[1:])
    if len(distinct) <= max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]
