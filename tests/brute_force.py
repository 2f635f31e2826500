"""Naive reference implementations of the iterative algorithms, one document at a time."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.checks import stored

ITERATIONS = 50
PRIOR = 0.1


def documents(data_dir: str) -> dict[str, list[str]]:
    """Return the non-null terms among each track's first five."""
    songs = stored(data_dir, "songs").select(["track_id", "artist_terms"]).to_pylist()
    return {
        song["track_id"]: [
            term for term in (song["artist_terms"] or [])[:5] if term is not None
        ]
        for song in songs
    }


def idf(corpus: dict[str, list[str]]) -> dict[str, float]:
    doc_freq = Counter(term for terms in corpus.values() for term in set(terms))
    return {term: math.log((len(corpus) + 1) / (n + 1)) for term, n in doc_freq.items()}


def load_stored_model(data_dir: str) -> tuple[list[int], dict[str, np.ndarray]]:
    """Return the stored model's sorted topic ids and each term's topic weights."""
    valid_rows = [
        row
        for row in stored(data_dir, "topic_terms").to_pylist()
        if math.isfinite(row["weight"]) and row["weight"] > 0
    ]
    topics = sorted({row["topic"] for row in valid_rows})
    weights = defaultdict(lambda: np.zeros(len(topics)))
    for row in valid_rows:
        weights[row["term"]][topics.index(row["topic"])] = row["weight"]
    return topics, dict(weights)


def probabilities(weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    totals = sum(weights.values())
    return {term: topic_weights / totals for term, topic_weights in weights.items()}


def mixture(
    terms: list[str],
    phi: dict[str, np.ndarray],
    prior: float = PRIOR,
    term_weights: dict | None = None,
) -> np.ndarray:
    """Infer one document's topic mixture with phi held fixed."""
    n_topics = len(next(iter(phi.values())))
    theta = np.full(n_topics, 1 / n_topics)
    for _ in range(ITERATIONS):
        counts = [
            _expected_counts(term, theta, phi, term_weights)
            for term in terms
            if term in phi
        ]
        theta = _normalise(sum(counts, np.full(n_topics, prior)))
    return theta


def estimate(
    corpus: dict[str, list[str]],
    initial_weights: dict[str, np.ndarray],
    prior: float = PRIOR,
    term_weights: dict | None = None,
    iterations: int = ITERATIONS,
) -> dict[str, np.ndarray]:
    """Jointly estimate topics and mixtures with EM, and return each term's topic weights."""
    n_topics = len(next(iter(initial_weights.values())))
    thetas = dict.fromkeys(corpus, np.full(n_topics, 1 / n_topics))
    weights = initial_weights
    for _ in range(iterations):
        phi = probabilities(weights)
        weights = {term: np.full(n_topics, PRIOR) for term in initial_weights}
        for track_id, terms in corpus.items():
            topic_totals = np.full(n_topics, prior)
            for term in terms:
                if term in phi:
                    counts = _expected_counts(term, thetas[track_id], phi, term_weights)
                    weights[term] += counts
                    topic_totals += counts
            thetas[track_id] = _normalise(topic_totals)
    return weights


def ridge_softmax(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit multinomial logistic regression by Newton's method; the last column holds intercepts."""
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf)
    x = np.column_stack(
        [(features - features.mean(axis=0)) / scale, np.ones(len(features))]
    )
    n_classes = labels.max() + 1
    one_hot = np.eye(n_classes)[labels]
    ridge = np.tile([*[penalty] * features.shape[1], 0.0], n_classes)
    beta = np.zeros((n_classes, x.shape[1]))
    for _ in range(30):
        exp_logits = np.exp(x @ beta.T)
        p = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = ((p - one_hot).T @ x).ravel() / len(x) + ridge * beta.ravel()
        jacobian = p[:, :, None] * (np.eye(n_classes) - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", jacobian, x, x, optimize=True) / len(x)
        hessian = hessian.reshape(beta.size, -1) + np.diag(ridge)
        beta -= np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0].reshape(beta.shape)
    return beta


def weighted_f1(pairs: list[tuple[str, str]]) -> float:
    """Return the support-weighted F1 score of (label, prediction) pairs."""
    support, predicted = (Counter(values) for values in zip(*pairs))
    correct = Counter(label for label, prediction in pairs if label == prediction)
    return sum(
        n * 2 * correct[label] / (n + predicted[label]) for label, n in support.items()
    ) / len(pairs)


def _expected_counts(
    term: str, theta: np.ndarray, phi: dict, term_weights: dict | None
) -> np.ndarray:
    return _normalise(theta * phi[term]) * (term_weights[term] if term_weights else 1.0)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum()
