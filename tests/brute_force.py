"""Brute-force NumPy reference implementations for verifying the distributed algorithms."""

import hashlib
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np


def squared_distances(left, right):
    return sum(np.square(a[:, None] - b) for a, b in zip(left.T, right.T))


def shuffled_indices(ids, seed):
    """Return indices in the seeded hash order used for dataset splits."""
    return np.argsort(
        [hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest() for row_id in ids]
    )


def train_test_indices(ids, seed=0):
    order = shuffled_indices(ids, seed)
    n_test = -(-len(ids) // 4)
    return order[n_test:], order[:n_test]


def nearest(queries, points, k):
    """Return the indices of each query's k nearest neighbours. ``points`` must be sorted by id."""
    return np.argsort(squared_distances(queries, points), axis=1, kind="stable")[:, :k]


def dbscan(points, ids, min_samples, eps):
    within_eps = squared_distances(points, points) <= eps * eps
    is_core = within_eps.sum(axis=1) >= min_samples
    unassigned = np.iinfo(np.int64).max
    labels = np.where(is_core, ids, unassigned)
    while True:
        min_labels = np.where(within_eps & is_core, labels, unassigned).min(axis=1)
        if np.array_equal(min_labels, labels):
            return np.where(labels == unassigned, -1, labels), is_core
        labels = min_labels


def ward_merges(points):
    """Return Ward merges in order as (right, left, height, size), merging the closest pair with ties in id order."""
    size = np.ones(len(points))
    total = points.astype(float)
    cost = squared_distances(points, points) + np.diag(np.full(len(points), np.inf))
    min_cost, merges = cost.min(axis=1), []
    for _ in range(len(points) - 1):
        left = min_cost.argmin()
        right = cost[left].argmin()
        merges.append(
            (right, left, np.sqrt(cost[left, right]), int(size[left] + size[right]))
        )
        affected = np.isfinite(min_cost) & (
            (min_cost == cost[left]) | (min_cost == cost[right])
        )
        size[left], total[left] = size[left] + size[right], total[left] + total[right]
        scaled_sq_dist = np.square(
            size[:, None] * total[left] - size[left] * total
        ).sum(axis=1)
        merged_cost = 2 * scaled_sq_dist / (size * size[left] * (size + size[left]))
        cost[left] = cost[:, left] = np.where(
            np.isfinite(cost[left]), merged_cost, np.inf
        )
        cost[right] = cost[:, right] = np.inf
        min_cost[affected] = cost[affected].min(axis=1)
    return merges


def ward_cut(merges, n_clusters):
    cluster = np.arange(len(merges) + 1)
    for right, left, _, _ in merges[: len(cluster) - n_clusters]:
        cluster[cluster == right] = left
    return cluster


def within_cluster_sse(points, cluster):
    return sum(
        np.square(points[cluster == c] - points[cluster == c].mean(axis=0)).sum()
        for c in np.unique(cluster)
    )


def best_kmeans_cost(points, k, restarts=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            cluster = (
                np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
            ).argmin(axis=1)
            centroids = np.array(
                [points[cluster == c].mean(axis=0) for c in np.unique(cluster)]
            )
        costs.append(within_cluster_sse(points, cluster))
    return min(costs)


def log_density(queries, points, bandwidth=0.5):
    exponents = -squared_distances(queries, points) / (2 * bandwidth**2)
    normalizer = (2 * np.pi * bandwidth**2) ** (points.shape[1] / 2)
    return np.logaddexp.reduce(exponents, axis=1) - np.log(len(points) * normalizer)


def principal_axes(points):
    axes = np.linalg.svd(points - points.mean(axis=0), full_matrices=False).Vh
    return (
        axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    )


def scaled_polynomial_features(points, train_points, degree=2):
    """Return polynomial features up to ``degree``, after min-max scaling fitted on ``train_points``."""
    feature_range = np.ptp(train_points, axis=0)
    scaled = (points - train_points.min(axis=0)) / np.where(
        feature_range == 0, np.inf, feature_range
    )
    pairs = combinations_with_replacement(scaled.T, 2) if degree == 2 else []
    return np.column_stack([scaled, *(a * b for a, b in pairs)])


def fit_ridge(features, labels, alpha=0.0):
    """Fit ridge regression and return the weights and intercept."""
    design = np.vstack(
        [features - features.mean(axis=0), np.sqrt(alpha) * np.eye(features.shape[1])]
    )
    weights = np.linalg.lstsq(
        design, np.pad(labels - labels.mean(), (0, features.shape[1]))
    )[0]
    return weights, labels.mean() - features.mean(axis=0) @ weights


def r2(model, features, labels):
    weights, intercept = model
    return 1 - np.square(features @ weights + intercept - labels).mean() / labels.var()


def logistic(points, labels, c=1.0):
    """Fit logistic regression with Newton's method and return the weights and intercept."""
    design = np.insert(points, 0, 1, axis=1)
    penalty = np.diag([0] + [1.0] * points.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = penalty + c * (design.T * probability * (1 - probability)) @ design
        weights -= np.linalg.solve(
            hessian, penalty @ weights + c * design.T @ (probability - labels)
        )
    return weights[1:], weights[0]


def solve_svm_dual(kernel, signs, c, max_steps=200_000):
    """Return the signed dual weights and intercept, using sequential minimal optimization (SMO)."""
    weights = np.zeros(len(signs))
    gradient = signs.astype(float)
    lower = np.minimum(0, c * signs)
    upper = np.maximum(0, c * signs)
    diagonal = kernel.diagonal().copy()
    for _ in range(max_steps):
        grad_up = np.where(weights < upper, gradient, -np.inf)
        grad_down = np.where(weights > lower, gradient, np.inf)
        i = grad_up.argmax()
        if grad_up[i] - grad_down.min() < 1e-3:
            break
        curvature = np.maximum(diagonal[i] + diagonal - 2 * kernel[i], 1e-12)
        j = np.where(
            grad_down < grad_up[i], np.square(gradient[i] - gradient) / curvature, -1
        ).argmax()
        step = min(
            upper[i] - weights[i],
            weights[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature[j],
        )
        weights[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
    return weights, (grad_up[i] + grad_down.min()) / 2


def hinge_objective_lower_bound(points, labels, c):
    """Return the dual lower bound on the hinge objective, which is tight once the dual has converged."""
    centred = points - points.mean(axis=0)
    weights, _ = solve_svm_dual(centred @ centred.T, 2 * labels - 1, c)
    return np.abs(weights).sum() - np.square(weights @ centred).sum() / 2


def kernel_margins(queries, points, signs, c, gamma):
    weights, intercept = solve_svm_dual(
        np.exp(-gamma * squared_distances(points, points)), signs, c
    )
    return np.exp(-gamma * squared_distances(queries, points)) @ weights + intercept


def predict_kernel_svm(queries, points, labels, c, gamma):
    classes = np.unique(labels)
    votes = np.zeros((len(queries), len(classes)))
    for neg, pos in combinations(range(len(classes)), 2):
        in_pair = np.isin(labels, classes[[neg, pos]])
        margins = kernel_margins(
            queries,
            points[in_pair],
            np.where(labels[in_pair] == classes[pos], 1, -1),
            c,
            gamma,
        )
        votes[np.arange(len(queries)), np.where(margins > 0, pos, neg)] += 1
    return classes[votes.argmax(axis=1)]


def gini_tree(points, labels, max_depth=np.inf):
    """Fit an exact Gini tree and return the number of correctly classified rows and the total gain per feature."""
    counts = np.equal.outer(labels, np.unique(labels)).astype(float)
    total = counts.sum(axis=0)
    best_split = (-1, None, None)
    for feature in range(points.shape[1] if max_depth > 0 and len(total) > 1 else 0):
        order = np.argsort(points[:, feature])
        values, left_counts = points[order, feature], counts[order].cumsum(axis=0)[:-1]
        gains = sum(
            np.square(side).sum(axis=1) / side.sum(axis=1)
            for side in (left_counts, total - left_counts)
        )
        gains = np.where(
            values[:-1] < values[1:], gains - total @ total / len(labels), -1
        )
        best_split = max(
            best_split,
            (gains.max(), feature, values[gains.argmax()]),
            key=lambda split: split[0],
        )
    gain, feature, threshold = best_split
    if feature is None:
        return total.max(), np.zeros(points.shape[1])
    left = points[:, feature] <= threshold
    n_correct, gains = zip(
        *(
            gini_tree(points[side], labels[side], max_depth - 1)
            for side in (left, ~left)
        )
    )
    return sum(n_correct), sum(gains) + gain * np.eye(points.shape[1])[feature]


def exact_tree(points, labels, path=""):
    """Map each node's path to (feature, threshold, majority label). Ties go to the lowest feature, then threshold."""
    classes, counts = np.unique(labels, return_counts=True)
    best_purity, split = -1, (None, None)
    for feature in range(points.shape[1] if len(classes) > 1 else 0):
        order = np.argsort(points[:, feature])
        values, left_counts = points[order, feature], np.equal.outer(
            labels[order], classes
        ).cumsum(axis=0)
        for i in np.flatnonzero(np.diff(values)):
            purity = sum(
                Fraction(int(side @ side), int(side.sum()))
                for side in (left_counts[i], counts - left_counts[i])
            )
            if purity > best_purity:
                best_purity = purity
                split = (feature, (values[i] + values[i + 1]) / 2)
    nodes = {path: (*split, classes[counts.argmax()])}
    if best_purity >= 0:
        left = points[:, split[0]] <= split[1]
        for branch, side in (("L", left), ("R", ~left)):
            nodes |= exact_tree(points[side], labels[side], path + branch)
    return nodes


def find_leaf(nodes, point):
    """Return the path and label of a point's leaf in an ``exact_tree``."""
    path = ""
    while (node := nodes[path])[0] is not None:
        path += "L" if point[node[0]] <= node[1] else "R"
    return path, node[2]


def outline_levels(points, cluster):
    """Return (cluster, size, min log density inside, max outside, contour level) for clusters of two or more points."""
    levels = []
    for cluster_id in np.unique(cluster):
        if (in_cluster := cluster == cluster_id).sum() > 1:
            density = log_density(points, points[in_cluster])
            min_inside = density[in_cluster].min()
            max_outside = density[~in_cluster].max()
            levels.append(
                (
                    cluster_id,
                    in_cluster.sum(),
                    min_inside,
                    max_outside,
                    0.8 * min_inside + 0.2 * max_outside,
                )
            )
    return levels


def pairs_within_radius(points, ids, radius):
    """Return (lower id, higher id, distance) for each pair within ``radius``. ``points`` must be sorted by id."""
    sq_dist = squared_distances(points, points)
    left, right = np.nonzero(np.triu(sq_dist <= radius * radius, 1))
    return list(zip(ids[left], ids[right], np.sqrt(sq_dist[left, right])))


def sparse_ridge(rows, labels, alpha):
    """Fit dual ridge regression on feature dicts. Return the sorted terms, feature matrix, weights and intercept."""
    term_index = {term: index for index, term in enumerate(sorted(set().union(*rows)))}
    matrix = np.zeros((len(rows), len(term_index)))
    for dense_row, row in zip(matrix, rows):
        dense_row[[term_index[term] for term in row]] = list(row.values())
    centred = matrix - matrix.mean(axis=0)
    weights = (
        np.linalg.solve(
            centred @ centred.T + alpha * np.eye(len(rows)), labels - labels.mean()
        )
        @ centred
    )
    return (
        list(term_index),
        matrix,
        weights,
        labels.mean() - matrix.mean(axis=0) @ weights,
    )
