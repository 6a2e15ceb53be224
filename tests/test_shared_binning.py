"""Check that tuning trials reuse feature bins and skip unnecessary histogram sums."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from cohortwatch.models import boosting, trees
from cohortwatch.models.settings import BoostingSettings
from cohortwatch.operators.matrices import to_list_array

SIZE = 2000
FEATURES = np.random.default_rng(0).normal(size=(SIZE, 6)).astype(np.float32)
LABELS = np.digitize(FEATURES.sum(axis=1), [0.4, 1.5])
VALIDATION_MASK = np.arange(SIZE) % 10 == 0


def test_trials_reuse_bins_and_match_independent_fits(monkeypatch):
    columns = [np.arange(SIZE), LABELS, VALIDATION_MASK, to_list_array(FEATURES)]
    students = pa.table(columns, ["draw", "dropout_risk", "validates", "features"])
    trials = [
        BoostingSettings(rounds=3, max_depth=depth, patience=2) for depth in (2, 3, 4)
    ]
    trials += [replace(trials[0], bins=8), replace(trials[0], patience=None)]
    expected = []
    for fit_id, settings in enumerate(trials):
        rounds = trees.boost(
            FEATURES, LABELS, VALIDATION_MASK & bool(settings.patience), settings
        )
        expected.append(
            boosting._run_boosting_rounds(fit_id, rounds, settings.patience)
        )

    monkeypatch.setattr(trees, "bin_numbers", Mock(wraps=trees.bin_numbers))
    assert list(boosting._fit_sequentially(students, enumerate(trials))) == expected
    assert trees.bin_numbers.call_count == 3


def test_tree_skips_histogram_sums_after_reaching_max_leaves(monkeypatch):
    monkeypatch.setattr(trees, "_left_sums", Mock(wraps=trees._left_sums))
    tree, *_ = next(
        trees.boost(FEATURES, LABELS, VALIDATION_MASK, BoostingSettings(max_leaves=4))
    )
    assert (len(tree.left), trees._left_sums.call_count) == (7, 2)
