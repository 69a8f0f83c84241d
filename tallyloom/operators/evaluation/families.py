"""Classifier families that cross-validate all hyperparameter settings, folds and scalings in shared passes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.evaluation.selection import Model
from tallyloom.operators.features import get_num_features
from tallyloom.operators.models.knn import KnnClassifier
from tallyloom.operators.models.logistic import fit_logistic, fit_logistic_groups
from tallyloom.parallel.passes import fold


class ClassifierCandidate(ABC):
    """One hyperparameter setting of a classifier family. Like any search candidate, it is called to fit a model."""

    @abstractmethod
    def __call__(self, rows: DataFrame) -> Model: ...

    @classmethod
    @abstractmethod
    def count_correct(
        cls,
        candidates: Mapping[str, Self],
        train: DataFrame,
        validation: DataFrame,
        n_trials: int,
    ) -> dict[str, np.ndarray]:
        """Count correct validation predictions per candidate and ``trial``, fitting on that trial's training rows."""


@dataclass(frozen=True)
class KnnCandidate(ClassifierCandidate):
    """k-NN candidate. All trials and candidates share one index and one search at the largest ``k``."""

    k: int

    def __call__(self, rows: DataFrame) -> Model:
        return KnnClassifier.fit(rows, [self.k])

    @classmethod
    def count_correct(
        cls,
        candidates: Mapping[str, Self],
        train: DataFrame,
        validation: DataFrame,
        n_trials: int,
    ) -> dict[str, np.ndarray]:
        correct_by_k = {
            candidate.k: np.zeros(n_trials, int) for candidate in candidates.values()
        }
        predictions = KnnClassifier.fit(
            train, list(correct_by_k), by="trial"
        ).transform(validation)
        for k, trial, n_correct in (
            predictions.groupBy("k", "trial")
            .agg(expr("count_if(predicted = label)"))
            .collect()
        ):
            correct_by_k[k][trial] = n_correct
        return {
            name: correct_by_k[candidate.k] for name, candidate in candidates.items()
        }


@dataclass(frozen=True)
class LogisticCandidate(ClassifierCandidate):
    """Logistic regression candidate. Newton steps are batched across all trials and values of ``c``."""

    c: float = 1.0

    def __call__(self, rows: DataFrame) -> Model:
        return fit_logistic(rows, self.c)

    @classmethod
    def count_correct(
        cls,
        candidates: Mapping[str, Self],
        train: DataFrame,
        validation: DataFrame,
        n_trials: int,
    ) -> dict[str, np.ndarray]:
        c_values = [candidate.c for candidate in candidates.values()]
        weights = fit_logistic_groups(
            train.select("features", "label", "trial"),
            get_num_features(train),
            n_trials,
            c_values,
        )

        def score_batch(
            points: np.ndarray, labels: np.ndarray, trials: np.ndarray
        ) -> np.ndarray:
            design = np.insert(points, 0, 1, axis=1)
            correct_masks = (
                (np.einsum("ij,ij->i", design, coefs[trials]) > 0) == labels
                for coefs in weights
            )
            return np.array(
                [
                    np.bincount(trials[mask], minlength=n_trials)
                    for mask in correct_masks
                ]
            )

        n_correct = fold(validation.select("features", "label", "trial"), score_batch)
        return dict(
            zip(
                candidates,
                np.zeros(weights.shape[:2], int) if n_correct is None else n_correct,
            )
        )
