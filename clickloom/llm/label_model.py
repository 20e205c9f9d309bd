"""A generative label model for noisy, correlated labelling functions (data programming; Ratner et al.).

The model can be fitted without ground truth. Given the latent class, each labelling function (LF) depends on at most
one other. The dependencies form the maximum spanning tree over conditional mutual information (Chow and Liu, 1968),
so correlated LFs are not double-counted. Weak edges are pruned, because a full tree could explain away the agreement
that identifies the class.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 300
TOLERANCE = 1e-4
SMOOTHING = 0.5
MIN_LABELS = 30
# Keep an edge if it explains at least this fraction of either LF's entropy given the class.
MIN_DEPENDENCE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """``joint[c, i, a, j, b]`` is the joint probability of class ``c``, LF ``i`` voting ``a`` and LF ``j`` voting ``b``.

    An LF with no dependency is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over distinct 0/1 vote patterns and their counts.

        ``labels`` holds each pattern's class, or NaN if it is unlabelled. If all are NaN, the class that the LFs fire
        on is assumed to be 1. Given enough labels, the total weight of the unlabelled rows is capped at that of the
        labelled rows, so that the classes do not drift towards unrelated clusters in the corpus (Nigam et al., 2000).
        """
        num_labelled = counts[~np.isnan(labels)].sum()
        num_unlabelled = counts[np.isnan(labels)].sum()
        if MIN_LABELS <= num_labelled < num_unlabelled:
            counts = np.where(
                np.isnan(labels), counts * (num_labelled / num_unlabelled), counts
            )
        one_hot_votes = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * votes.shape[1])
            .astype(np.float64)
        )
        probs = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), probs, labels)
            expected_counts = np.stack(
                [
                    (one_hot_votes.T * counts * weights) @ one_hot_votes
                    for weights in (1 - soft_labels, soft_labels)
                ]
            )
            joint = (
                expected_counts.reshape(2, votes.shape[1], 2, votes.shape[1], 2)
                + SMOOTHING
            )
            joint /= joint.sum(axis=(0, 2, 4), keepdims=True)
            model = cls(joint, _dependency_parents(_mutual_information(joint)))
            probs, prev_probs = model.posterior(votes), probs
            if np.allclose(probs, prev_probs, atol=TOLERANCE):
                break
        return model

    @property
    def precisions(self) -> np.ndarray:
        """Estimated precision of each LF: P(class = 1 | vote = 1)."""
        positive_vote_probs = self.joint[:, :, 1, 0].sum(axis=2)
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    @property
    def recalls(self) -> np.ndarray:
        """Estimated recall of each LF: P(vote = 1 | class = 1)."""
        positive_class_probs = self.joint[1, :, :, 0].sum(axis=2)
        return positive_class_probs[:, 1] / positive_class_probs.sum(axis=1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_joint = np.log(self.joint[:, 0, :, 0].sum(axis=(1, 2)))[:, None]
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, :, parent]
            if parent == lf:
                pair_probs = pair_probs.sum(axis=2, keepdims=True).repeat(2, axis=2)
            log_joint = (
                log_joint
                + np.log(pair_probs / pair_probs.sum(axis=1, keepdims=True))[
                    :, votes[:, lf], votes[:, parent]
                ]
            )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    independent_joint = (
        joint.sum(axis=2, keepdims=True)
        * joint.sum(axis=4, keepdims=True)
        / joint.sum(axis=(2, 4), keepdims=True)
    )
    return (joint * np.log(joint / independent_joint)).sum(axis=(0, 2, 4))


def _dependency_parents(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, pruning weak edges. The input's diagonal holds entropies."""
    parents = np.arange(len(mutual_info))
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        parent, child = divmod(
            np.argmax(np.where(visited[:, None] & ~visited, mutual_info, -np.inf)),
            len(parents),
        )
        visited[child] = True
        if (
            mutual_info[parent, child]
            >= MIN_DEPENDENCE * mutual_info.diagonal()[[parent, child]].min()
        ):
            parents[child] = parent
    return parents
