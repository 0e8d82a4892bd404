"""A generative label model for weak supervision of toxic versus clean text (after Ratner et al., 2016).

Given the latent label, each labelling function (LF) depends on one parent LF. These dependencies form the tree
that maximises conditional mutual information (Friedman, Geiger and Goldszmidt, 1997), so correlated LFs are not
double-counted. Expectation-maximisation fits the tree and the firing rates jointly. It needs only the number of
texts per vote mask (one bit per LF), and holds observed labels fixed.
"""

from dataclasses import dataclass

import numpy as np

_STARTING_VOTES = (1, 2, 3)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
# Prior LF firing rates on clean and on toxic texts, weighted by a pseudo-count of two texts.
_PRIOR_RATES = np.array([0.01, 0.3])
_PRIOR_TEXTS = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``rates[label, lf, parent_vote]`` is the probability that an LF fires.

    ``parents`` is -1 for the root of the tree. ``accuracies`` holds each LF's estimated precision, and
    ``correlations`` holds the pairwise LF correlations after controlling for the label.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_chances(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each vote mask and label: row 0 for clean, row 1 for toxic."""
        lf_indices = np.arange(len(self.parents))
        votes = vote_masks[:, None] >> lf_indices & 1
        rates = self.rates[:, lf_indices, votes[:, self.parents] * (self.parents >= 0)]
        class_priors = [[1 - self.toxic_share], [self.toxic_share]]
        return np.log(class_priors) + np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic, given its vote mask."""
        clean, toxic = self.log_chances(vote_masks)
        return np.exp(toxic - np.logaddexp(clean, toxic))


def fit_label_model(
    vote_masks: np.ndarray, labels: np.ndarray, counts: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model to text ``counts`` per vote mask and label. Labels are 0, 1, or NaN if unknown.

    The likelihood has local maxima, so EM is restarted from several initial vote thresholds for the toxic label.
    """
    votes = (vote_masks[:, None] >> np.arange(num_lfs) & 1).astype(float)
    is_unlabelled = np.isnan(labels)

    def run_em(min_votes: int) -> LabelModel:
        toxic_probs = np.where(is_unlabelled, votes.sum(axis=1) >= min_votes, labels)
        for _ in range(_MAX_ITERATIONS):
            model = _estimate_parameters(
                votes, np.stack([1 - toxic_probs, toxic_probs]) * counts
            )
            toxic_probs, prev_probs = (
                np.where(is_unlabelled, model.posterior(vote_masks), labels),
                toxic_probs,
            )
            if np.abs(toxic_probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def log_likelihood(model: LabelModel) -> float:
        clean, toxic = model.log_chances(vote_masks)
        return counts @ np.where(
            is_unlabelled,
            np.logaddexp(clean, toxic),
            np.where(labels == 1, toxic, clean),
        )

    return max(map(run_em, _STARTING_VOTES), key=log_likelihood)


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: estimate the model from ``weights``, the expected text counts per label and vote mask."""
    lf_indices = np.arange(votes.shape[1])
    outcomes = (1 - votes, votes)
    # joint[label, a, b, i, j] counts the texts on which LF i votes a and LF j votes b.
    joint = np.array(
        [
            [[(left.T * weight) @ right for right in outcomes] for left in outcomes]
            for weight in weights
        ]
    )
    marginal = joint.sum(axis=2, keepdims=True)
    class_counts = weights.sum(axis=1)
    expected = (
        marginal
        * joint.sum(axis=1, keepdims=True)
        / np.maximum(class_counts, 1e-12).reshape(2, 1, 1, 1, 1)
    )
    parents = _maximum_spanning_tree(
        (joint * np.log((joint + 1e-12) / (expected + 1e-12))).sum(axis=(0, 1, 2))
    )

    fire_counts = weights @ votes
    marginal_rates = (fire_counts + _PRIOR_TEXTS * _PRIOR_RATES[:, None]) / (
        class_counts[:, None] + _PRIOR_TEXTS
    )
    by_parent = joint[:, :, :, lf_indices, parents]
    rates = (by_parent[:, 1] + _PRIOR_TEXTS * marginal_rates[:, None]) / (
        by_parent.sum(axis=1) + _PRIOR_TEXTS
    )
    rates = np.where(parents >= 0, rates, marginal_rates[:, None]).mT

    covariances = (joint - expected)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    accuracies = (fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1)
    toxic_share = (class_counts[1] + 1) / (class_counts.sum() + 2)
    return LabelModel(
        toxic_share,
        parents,
        rates,
        accuracies,
        covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = np.unravel_index(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            weights.shape,
        )
        parents[child], in_tree[child] = parent, True
    return parents
