"""A gap-weighted subsequence kernel (Lodhi et al. 2002) and a support vector machine that uses it.

Two words are similar if they share characters in the same order, even with gaps: "idiot" is close
to "idxiot" and "idiiot". The SVM uses the Nystroem approximation, representing each word only by
its kernel values against a small set of landmark words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cohortwatch.llm.arrays import chunk_by_cost, concat_ranges, run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODE_BITS = 42
_SHAPE_BITS = 7
_CHARACTERS_PER_BATCH = 2048


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of length ``order`` spanning at most ``max_span`` characters.

    Each skipped character multiplies a subsequence's weight by ``decay``. Words are padded with
    start and end markers. The normalised kernel is raised to the power ``degree`` to sharpen it.
    """

    order: int = 3
    max_span: int = 6
    decay: float = 0.8
    degree: int = 3

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse features as (word index, subsequence hash, weight) arrays."""
        padded = "".join(f"\x02{word}\x03" for word in words)
        characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(w) + 2 for w in words]
        )
        shapes = [
            (0, *rest) for rest in combinations(range(1, self.max_span), self.order - 1)
        ]
        keys = []
        for shape_id, shape in enumerate(shapes):
            count = max(0, len(word_ids) - shape[-1])
            codes = np.zeros(count, np.uint64)
            for offset in shape:
                codes = (codes + characters[offset : offset + count]) * _HASH_MULTIPLIER
            key = word_ids[:count] << np.uint64(_CODE_BITS) | codes >> np.uint64(
                64 - _CODE_BITS
            )
            in_same_word = word_ids[:count] == word_ids[shape[-1] :]
            keys.append(
                key[in_same_word] << np.uint64(_SHAPE_BITS) | np.uint64(shape_id)
            )
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        decays = self.decay ** np.array(
            [shape[-1] + 1 - self.order for shape in shapes]
        )
        entry_starts = run_starts(keys >> _SHAPE_BITS)
        weights = np.add.reduceat(decays[keys & (1 << _SHAPE_BITS) - 1], entry_starts)
        entries = keys[entry_starts] >> _SHAPE_BITS
        rows = entries >> _CODE_BITS
        codes = entries & (1 << _CODE_BITS) - 1
        return rows, codes, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class Landmarks:
    """Landmark words for the Nystroem approximation, indexed by subsequence hash."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        rows, codes, weights = kernel.features(self.words)
        order = np.argsort(codes, kind="stable")
        self._landmark = rows[order]
        self._weight = weights[order]
        self._first = run_starts(codes[order])
        self._codes = codes[order][self._first]
        self._holders = np.diff(self._first, append=len(codes))

    def compare(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        yield np.zeros((0, len(self.words)), np.float32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        for chunk in chunk_by_cost(lengths, _CHARACTERS_PER_BATCH):
            rows, codes, weights = self.kernel.features(words[chunk])
            columns = np.searchsorted(self._codes, codes)
            is_match = np.append(self._codes, -1)[columns] == codes
            match_counts = self._holders[columns[is_match]]
            entries = concat_ranges(self._first[columns[is_match]], match_counts)
            shape = chunk.stop - chunk.start, len(self.words)
            cells = (
                np.repeat(rows[is_match] * shape[1], match_counts)
                + self._landmark[entries]
            )
            products = (
                np.repeat(weights[is_match], match_counts) * self._weight[entries]
            )
            cosines = (
                np.bincount(cells, products, np.prod(shape))
                .reshape(shape)
                .astype(np.float32)
            )
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection from kernel values to features.

        Inner products of the projected features approximate the kernel.
        """
        gram = np.concatenate(list(self.compare(self.words))).astype(np.float64)
        eigvals, eigvecs = np.linalg.eigh(gram)
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Fit weights that minimise ``|w|^2 / 2 + sum(costs * hinge^2)`` using Newton's method."""
    n_features = features.shape[1]

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            0, 1 - labels * (features @ weights.astype(features.dtype) + bias)
        )

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ hinge_loss(weights) ** 2

    weights = np.zeros(n_features)
    for _ in range(50):
        hessian = np.eye(n_features) / 2
        rhs = np.zeros(n_features)
        support = np.flatnonzero(hinge_loss(weights))
        for rows in np.array_split(support, len(support) // 2048 + 1):
            vectors = features[rows].astype(np.float64)
            hessian += (vectors.T * costs[rows]) @ vectors
            rhs += (costs[rows] * (labels[rows] - bias)) @ vectors
        direction = np.linalg.solve(hessian, rhs) - weights
        candidate = min((weights + direction / 2**i for i in range(8)), key=objective)
        if objective(candidate) > objective(weights) * (1 - 1e-4):
            break
        weights = candidate
    return weights


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt 1999) from margins to probabilities; return slope and intercept."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (target - probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return max(float(coefficients[0]), 0.0), float(coefficients[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
