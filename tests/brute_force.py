"""Simple, slow NumPy reference implementations for validating the library's models.

They deliberately use different algorithms from the library.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd

from oddsmith.schema import CLASSES, MODEL_FEATURES


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise the objective with standard BFGS, using only its value and gradient."""
    params = np.zeros(n_params)
    inv_hessian = np.eye(n_params) / 10
    loss, gradient = objective(params)
    for _ in range(5000):
        if np.abs(gradient).max() < 1e-8:
            return params
        step = -inv_hessian @ gradient
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-10:
                step /= 2
        grad_delta = trial[1] - gradient
        rho = 1 / (step @ grad_delta)
        scaled_delta = inv_hessian @ grad_delta
        inv_hessian += (
            rho * (1 + rho * grad_delta @ scaled_delta) * np.outer(step, step)
        )
        inv_hessian -= rho * (
            np.outer(scaled_delta, step) + np.outer(step, scaled_delta)
        )
        params, (loss, gradient) = params + step, trial
    raise AssertionError("the brute-force fit did not converge")


class ReferenceLogisticRegression:
    """Multinomial logistic regression with one weight vector per observed class."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        finite_x = np.ma.masked_invalid(x)
        self.mean = finite_x.mean(axis=0).filled(0)
        self.deviation = np.where(
            finite_x.ptp(axis=0).filled(0) > 0, finite_x.std(axis=0), np.inf
        )
        design = self.design(x)
        one_hot = np.asarray(labels)[:, None] == np.unique(labels)
        penalty_mask = (np.arange(design.shape[1]) > 0)[:, None]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params.reshape(-1, one_hot.shape[1])
            probs = softmax(design @ weights)
            loss = -np.log(probs[one_hot]).sum() + (penalty_mask * weights**2).sum() / 2
            return loss, (design.T @ (probs - one_hot) + penalty_mask * weights).ravel()

        best_params = minimize_bfgs(objective, design.shape[1] * one_hot.shape[1])
        self.objective = objective(best_params)[0]
        self.weights = best_params.reshape(-1, one_hot.shape[1])
        self.weights[0] -= self.weights[0].mean()
        self.log_loss = -np.log(self.probabilities(x)[one_hot]).mean()

    def design(self, x: np.ndarray) -> np.ndarray:
        centred = np.where(np.isfinite(x), x - self.mean, 0)
        return np.column_stack([np.ones(len(x)), centred / self.deviation])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.design(x) @ self.weights)


def isotonic(
    scores: np.ndarray, hits: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit isotonic regression using the max-min formula over all ranges of distinct scores."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    sums = np.bincount(knot_indices, hits)
    counts = np.bincount(knot_indices)
    values = np.zeros(len(knots))
    for start in range(len(knots)):
        means = sums[start:].cumsum() / counts[start:].cumsum()
        values[start:] = np.maximum(
            values[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda new_scores: np.interp(new_scores, knots, values)


def sigmoid(scores: np.ndarray, hits: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Fit Platt scaling on the unaggregated rows."""
    targets = np.where(
        hits, (hits.sum() + 1) / (hits.sum() + 2), 1 / ((~hits).sum() + 2)
    )
    design = np.column_stack([scores * (np.ptp(scores) > 0), np.ones(len(scores))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        exponent = design @ params
        loss = (np.logaddexp(0, exponent) - (1 - targets) * exponent).sum()
        return loss, (targets - 1 / (1 + np.exp(exponent))) @ design

    a, b = minimize_bfgs(objective, 2)
    return lambda new_scores: 1 / (1 + np.exp(a * new_scores + b))


def noisy(n_rows: int) -> pd.DataFrame:
    """Generate examples whose label is a noisy function of ``a`` and independent of ``b``."""
    rng = np.random.default_rng(0)
    df = pd.DataFrame(rng.normal(size=(n_rows, 2)), columns=["a", "b"]).assign(
        match_id=range(n_rows)
    )
    class_indices = np.digitize(df.a + rng.normal(size=n_rows), [-0.5, 0.5])
    return df.assign(label=np.array(CLASSES)[class_indices])


def predict_calibrated_ensemble(
    train_df: pd.DataFrame, features, x_test, n_folds: int, fit_scorer
) -> np.ndarray:
    """Split the ordered rows into stratified folds and average the calibrated fold predictions."""
    by_class = train_df.groupby("match_outcome").match_outcome
    fold_ids = (n_folds * by_class.cumcount() // by_class.transform("size")).to_numpy()
    x = train_df[features].to_numpy()
    labels = train_df.match_outcome.to_numpy()
    predictions = []
    for is_holdout in (fold_ids == fold_id for fold_id in range(n_folds)):
        scorer = fit_scorer(x[~is_holdout], labels[~is_holdout])
        calibrators = map(
            isotonic,
            scorer(x[is_holdout]).T,
            (labels[is_holdout] == c for c in CLASSES),
        )
        probs = np.column_stack(
            [
                calibrate(scores)
                for calibrate, scores in zip(calibrators, scorer(x_test).T)
            ]
        )
        probs[probs.sum(axis=1) == 0] = 1
        predictions.append(probs / probs.sum(axis=1, keepdims=True))
    return np.mean(predictions, axis=0)


def fit_logistic_scorer(x: np.ndarray, labels: np.ndarray):
    model = ReferenceLogisticRegression(x, labels)
    return lambda x_new: (model.design(x_new)[:, :, None] * model.weights).sum(axis=1)


def get_training_examples(repaired_df: pd.DataFrame) -> tuple[pd.DataFrame, list[str]]:
    """Return a repaired feature table's labelled rows and its finite, non-constant features."""
    train_df = repaired_df[repaired_df.match_outcome.isin(CLASSES)].reset_index(
        drop=True
    )
    features = [
        f
        for f in MODEL_FEATURES
        if np.isfinite(train_df[f]).all() and train_df[f].nunique() > 1
    ]
    return train_df, features


def relative_log_loss(labels: pd.Series, probs: pd.DataFrame) -> float:
    """Validate the probabilities and return their log loss divided by that of the class priors."""
    probs = probs.to_numpy()
    one_hot = labels.to_numpy()[:, None] == np.array(CLASSES)
    assert (
        (probs >= 0).all()
        and (probs <= 1).all()
        and np.allclose(probs.sum(axis=1), 1, atol=1e-12)
    )
    priors = one_hot.mean(axis=0)
    return np.log(probs[one_hot]).mean() / (priors @ np.log(priors))
