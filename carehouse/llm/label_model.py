"""A generative model of noisy labelling functions (LFs), conditioned on a latent binary label.

Each LF depends on the label and on at most one other LF, so correlated LFs are not double-counted.
The dependencies form the maximum spanning forest by conditional mutual information, and the firing rates are
fitted by expectation maximisation. See Ratner et al., "Data programming", NeurIPS 2016, and Friedman, Geiger and
Goldszmidt, "Bayesian network classifiers", 1997.

Fitting only requires the count of each vote pattern, which takes a single aggregation over the corpus.
"""

from dataclasses import dataclass

import numpy as np

from carehouse.llm.common.logistic import sigmoid

NO_PARENT = -1

_EM_ITERATIONS = (100, 20)
_SMOOTHING = 0.1
# Votes give little evidence on whether an LF that fires alone is correct, so this prior favours trusting the LF.
_TOLERATED_FALSE_POSITIVES = 1
# Initial estimates: the probability that a text with no votes is positive, and the precision of a single vote.
_FIRST_BASE_RATE, _FIRST_PRECISION = 0.01, 0.85


@dataclass(frozen=True)
class LabelModel:
    prior: float
    parents: np.ndarray
    # Firing probability, indexed by label, LF, and whether the LF's parent fired.
    rates: np.ndarray
    # Estimated precision and recall of each LF for the positive class.
    precision: np.ndarray
    recall: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        rates = self.rates[
            :,
            np.arange(len(self.parents)),
            _parent_votes(votes, self.parents).astype(int),
        ]
        return np.log([[1 - self.prior], [self.prior]]) + np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_neg, log_pos = self.log_joint(votes)
        return sigmoid(log_pos - log_neg)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of boolean `votes` with frequencies `counts`. `labels` is 0, 1, or NaN if unknown.

    Labels are optional. If any are given, the total weight of unlabelled rows is capped at 100 labelled rows or a
    tenth of the labelled count, whichever is larger. Otherwise, on a large corpus, the latent classes would drift
    to absorb model misspecification.
    """
    is_labelled = ~np.isnan(labels)
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum() / 10, 100), 1
    )
    weights = np.where(is_labelled, labelled_weight * counts, counts)
    weights = weights * counts.sum() / max(weights.sum(), 1)

    def split_weights(probs: np.ndarray) -> np.ndarray:
        probs = np.where(is_labelled, labels, probs)
        return weights * np.array([1 - probs, probs])

    def run_em(parents: np.ndarray) -> LabelModel:
        model = _estimate_parameters(votes, split_weights(initial_probs), parents)
        # A rate discounted to zero never recovers, so only discount false positives after the rates converge.
        for fp_discount in np.repeat([0, _TOLERATED_FALSE_POSITIVES], _EM_ITERATIONS):
            model = _estimate_parameters(
                votes, split_weights(model.posterior(votes)), parents, fp_discount
            )
        return model

    def penalised_log_likelihood(model: LabelModel) -> float:
        log_neg, log_pos = model.log_joint(votes)
        log_likelihoods = np.where(
            is_labelled,
            np.where(labels == 1, log_pos, log_neg),
            np.logaddexp(log_neg, log_pos),
        )
        return weights @ log_likelihoods - edge_penalty * np.count_nonzero(
            model.parents != NO_PARENT
        )

    initial_probs = 1 - (1 - _FIRST_BASE_RATE) * (1 - _FIRST_PRECISION) ** votes.sum(
        axis=1
    )
    initial_weights = split_weights(
        _estimate_parameters(
            votes, split_weights(initial_probs), np.full(votes.shape[1], NO_PARENT)
        ).posterior(votes)
    )
    # Rank dependencies before EM converges, or a clique of correlated LFs would end up defining the latent label.
    # BIC then selects how many of the strongest edges to keep, at two parameters per edge.
    edge_penalty = np.log(weights.sum() + 2)
    parents, edge_gains = _dependency_forest(votes, initial_weights, edge_penalty)
    candidates = [
        np.where(edge_gains > threshold, parents, NO_PARENT)
        for threshold in np.unique(edge_gains)
    ]
    return max(map(run_em, candidates), key=penalised_log_likelihood)


def _estimate_parameters(
    votes: np.ndarray,
    label_weights: np.ndarray,
    parents: np.ndarray,
    fp_discount: int = 0,
) -> LabelModel:
    """Estimate the most likely parameters from each row's weight under each label (the M-step).

    When a parent's vote is rarely observed under a label, the rate backs off to the pooled rate of both labels,
    so the LF is uninformative in that case.
    """
    totals = label_weights.sum(axis=1) + _SMOOTHING * np.array([1, _FIRST_BASE_RATE])
    fire_counts = label_weights @ votes

    def estimate_rates(mask: np.ndarray) -> np.ndarray:
        fired = np.maximum(label_weights @ (votes & mask) - [[fp_discount], [0]], 0)
        support = label_weights @ mask
        return (
            fired
            + (fired.sum(axis=0) + _SMOOTHING) / (support.sum(axis=0) + 2 * _SMOOTHING)
        ) / (support + 1)

    parent_fired = _parent_votes(votes, parents)
    conditional_rates = np.stack(
        [estimate_rates(~parent_fired), estimate_rates(parent_fired)], axis=2
    )
    precision = fire_counts[1] / np.maximum(fire_counts.sum(axis=0), _SMOOTHING)
    return LabelModel(
        totals[1] / totals.sum(),
        parents,
        conditional_rates,
        precision,
        fire_counts[1] / totals[1],
    )


def _dependency_forest(
    votes: np.ndarray, label_weights: np.ndarray, min_gain: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each LF's parent, chosen by Prim's algorithm, and the log-likelihood gain of that edge."""
    num_lfs = votes.shape[1]
    outcomes = np.hstack([votes, ~votes]).astype(float)
    gains = np.zeros((num_lfs, num_lfs))
    for weights in label_weights:
        joint = outcomes.T @ (outcomes * weights[:, None])
        marginal = weights @ outcomes
        ratio = np.divide(
            joint * weights.sum(),
            np.outer(marginal, marginal),
            out=np.ones_like(joint),
            where=joint > 1e-12,
        )
        gains += (
            (joint * np.log(ratio)).reshape(2, num_lfs, 2, num_lfs).sum(axis=(0, 2))
        )

    parents = np.full(num_lfs, NO_PARENT)
    best_gains = np.full(num_lfs, min_gain)
    unvisited = np.ones(num_lfs, bool)
    for _ in range(num_lfs):
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents, best_gains


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != NO_PARENT)
