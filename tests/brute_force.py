"""Brute-force NumPy reference implementations of the statistics, for inputs that fit in memory."""

import numpy as np
import pyarrow as pa


def to_matrix(table: pa.Table, columns) -> np.ndarray:
    return np.column_stack([table[name].to_numpy().astype(float) for name in columns])


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T)))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each point, or all NaN if there is only one cluster."""
    clusters = np.unique(labels)
    result = np.full(len(points), np.nan)
    for row, label in enumerate(labels if len(clusters) > 1 else []):
        distances = pairwise_distances(points[row : row + 1], points)[0]
        n_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == cluster].mean()
            for cluster in clusters
            if cluster != label
        )
        result[row] = (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_peers and max(intra_dist, inter_dist)
            else 0
        )
    return result


def inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    return float((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia across `n_init` independent k-means++ fits."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(300):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            prev_centroids = centroids.copy()
            for cluster in np.unique(labels):
                centroids[cluster] = points[labels == cluster].mean(axis=0)
            if np.allclose(prev_centroids, centroids, atol=1e-4):
                break
        inertias.append(inertia(points, centroids))
    return min(inertias)


def power_transform(x: np.ndarray, power: float, family: str) -> np.ndarray:
    def box_cox(positive_values: np.ndarray, exponent: float) -> np.ndarray:
        return (
            np.log(positive_values)
            if exponent == 0
            else (positive_values**exponent - 1) / exponent
        )

    if family == "box_cox":
        return box_cox(x, power)
    return np.where(x >= 0, box_cox(1 + abs(x), power), -box_cox(1 + abs(x), 2 - power))


def log_likelihood(x: np.ndarray, power: float, family: str) -> float:
    log_values = np.log(x) if family == "box_cox" else np.sign(x) * np.log1p(abs(x))
    return (power - 1) * log_values.sum() - len(x) / 2 * np.log(
        power_transform(x, power, family).var()
    )


def is_near_quantile(
    estimate: float, values: np.ndarray, p: float, rank_error: float = 0.001
) -> bool:
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [np.floor((p - rank_error) * n), np.ceil((p + rank_error) * n) + 1], 1, n
    ).astype(int)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
