"""End-to-end tests of supervised learning queries against exact NumPy reference implementations."""

from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
from numpy.testing import assert_allclose, assert_array_equal

from tallyloom.operators.models.trees import fit_tree
from tallyloom.plans import articles, inputs, models
from tallyloom.sources.tables import table_path
from tests import brute_force
from tests.support import to_sorted_pandas, run_with_job_count


def test_linear_regression_weights_and_r2(spark, folder, load):
    ids, points, prices = load("dwellings", "price")
    train, test = brute_force.train_test_indices(ids, seed=42)
    model = brute_force.fit_ridge(points[train], prices[train])
    actual = to_sorted_pandas(models.linear_regression(spark, folder), "term")
    assert_array_equal(actual.term, range(-1, 13))
    assert_allclose(actual.weight, [model[1], *model[0]], rtol=1e-8)
    assert_allclose(
        actual.train_r2, brute_force.r2(model, points[train], prices[train])
    )
    assert_allclose(actual.test_r2, brute_force.r2(model, points[test], prices[test]))


def test_ridge_predictions_and_extreme_coefficients(spark, folder, load):
    all_points, (_, labelled_points, prices) = load("dwellings").points, load(
        "dwellings", "price"
    )
    weights, intercept = brute_force.fit_ridge(
        brute_force.scaled_polynomial_features(labelled_points, all_points),
        prices,
        alpha=1,
    )
    actual = to_sorted_pandas(models.ridge_regression(spark, folder), "dwelling_id")
    assert_allclose(
        actual.predicted,
        brute_force.scaled_polynomial_features(all_points, all_points) @ weights
        + intercept,
    )

    names = np.array(
        [f"f{i}" for i in range(13)]
        + [f"f{i}*f{j}" for i in range(13) for j in range(i, 13)]
    )
    order = np.concatenate([np.argsort(-weights)[:25], np.argsort(weights)[:25]])
    extremes = to_sorted_pandas(
        models.extreme_coefficients(spark, folder), "side", "rank"
    )
    assert_array_equal(extremes.term, names[order])
    assert_allclose(extremes.weight, weights[order])


def test_cv_scores_by_alpha_and_degree(spark, folder, load):
    _, points, prices = load("dwellings", "price")
    actual = to_sorted_pandas(models.score_matrix(spark, folder), "log_alpha")
    assert_array_equal(actual.log_alpha, range(-3, 3))
    for degree in (1, 2):
        scores = []
        for test in np.array_split(np.arange(len(points)), 5):
            train = np.delete(np.arange(len(points)), test)
            terms = brute_force.scaled_polynomial_features(
                points, points[train], degree
            )
            ridge_models = (
                brute_force.fit_ridge(terms[train], prices[train], 10.0**log_alpha)
                for log_alpha in actual.log_alpha
            )
            scores.append(
                [
                    brute_force.r2(model, terms[test], prices[test])
                    for model in ridge_models
                ]
            )
        assert_allclose(actual[f"degree_{degree}"], np.mean(scores, axis=0), rtol=1e-9)


def test_learning_curve(spark, folder, load):
    ids, points, prices = load("dwellings", "price")
    terms = brute_force.scaled_polynomial_features(points, points)
    folds = np.array_split(brute_force.shuffled_indices(ids, 1), 20)
    actual = to_sorted_pandas(
        models.regression_learning_curve(spark, folder), "model", "step"
    )
    assert len(actual) == 40
    assert_array_equal(
        actual.train_size, (len(ids) - len(folds[0])) * (19 + 9 * actual.step) // 190
    )
    for row in actual[actual.step.isin([0, 1, 7, 19])].itertuples():
        scores = []
        for test in folds:
            train = np.delete(np.arange(len(ids)), test)[: row.train_size]
            model = brute_force.fit_ridge(
                terms[train], prices[train], alpha=float(row.model == "ridge")
            )
            scores.append(
                [
                    brute_force.r2(model, terms[split], prices[split])
                    for split in (train, test)
                ]
            )
        assert_allclose([row.train_r2, row.test_r2], np.mean(scores, axis=0), rtol=1e-7)


def test_logistic_regression_probabilities(spark, folder, load):
    weights, intercept = brute_force.logistic(*load("specimens", "flagged")[1:])
    actual = to_sorted_pandas(models.logistic_regression(spark, folder), "specimen_id")
    assert_allclose(
        actual.probability,
        1 / (1 + np.exp(-load("specimens").points @ weights - intercept)),
        atol=1e-3,
    )
    assert_allclose(actual.probability, 1 / (1 + np.exp(-actual.margin)))
    assert_array_equal(actual.predicted, actual.margin > 0)


def test_linear_svm_objective_is_near_optimal(spark, folder, load):
    _, points, flags = load("specimens", "flagged")
    actual = to_sorted_pandas(models.linear_svm(spark, folder), "log_c")
    assert_array_equal(actual.log_c, [-2, 0, 2])
    for row in actual.itertuples():
        weights = np.array([row.w0, row.w1, row.w2, row.w3])
        c = 10.0**row.log_c
        margins = points @ weights + row.intercept
        assert_allclose(
            row.objective,
            weights @ weights / 2
            + c * np.maximum(0, 1 - (2 * flags - 1) * margins).sum(),
        )
        assert_allclose(
            [row.n_rows, row.accuracy], [len(points), ((margins > 0) == flags).mean()]
        )
        assert row.objective <= 1.01 * brute_force.hinge_objective_lower_bound(
            points, flags, c
        )


def test_rbf_svm_predictions_match_reference(spark, folder, load):
    ids, points, labels = load("specimens", "label")
    train, test = map(np.sort, brute_force.train_test_indices(ids))
    actual = to_sorted_pandas(models.rbf_svm(spark, folder), "specimen_id")
    assert_array_equal(actual[["specimen_id", "label"]].T, [ids[test], labels[test]])
    expected = brute_force.predict_kernel_svm(
        points[test], points[train], labels[train], c=1, gamma=0.1
    )
    assert (actual.predicted != expected).sum() <= 1 + 0.01 * len(test)
    assert np.isfinite(actual.decision).all()


def test_support_vectors_match_reference(spark, folder, load):
    ids, points, flags = load("specimens", "flagged")
    signed_labels = 2 * flags - 1
    expected = signed_labels * brute_force.kernel_margins(
        points[:, :2], points[:, :2], signed_labels, c=1, gamma=0.1
    )
    actual = to_sorted_pandas(models.support_vectors(spark, folder), "specimen_id")
    support_indices = np.searchsorted(ids, actual.specimen_id)
    assert actual.signed_margin.max() <= 1.001
    assert np.isin(ids[expected < 0.9], actual.specimen_id).all()
    assert_array_equal(actual.side, signed_labels[support_indices])
    assert_allclose(actual.signed_margin, expected[support_indices], atol=0.15)


def test_svm_decision_grid_matches_reference(spark, folder, load):
    _, points, flags = load("specimens", "flagged")
    actual = to_sorted_pandas(models.svm_decision_grid(spark, folder), "i", "j")
    expected = brute_force.kernel_margins(
        actual[["x", "y"]].values, points[:, :2], 2 * flags - 1, c=1, gamma=0.1
    )
    assert len(actual) == 10_000
    assert_array_equal(actual.predicted, actual.margin > 0)
    assert_allclose(actual.margin, expected, atol=0.2)


def test_confusion_matrix_per_threshold_matches_reference(spark, folder, load):
    ids, points, flags = load("specimens", "flagged")
    train, test = brute_force.train_test_indices(ids)
    margins = brute_force.kernel_margins(
        points[test, :2], points[train, :2], 2 * flags[train] - 1, c=1, gamma=0.05
    )
    actual = to_sorted_pandas(models.threshold_decisions(spark, folder), "threshold")
    assert_array_equal(actual.threshold, [-0.8, 0])
    for row in actual.itertuples():
        expected = np.bincount(2 * flags[test] + (margins > row.threshold), minlength=4)
        assert_allclose(
            [row.tn, row.fp, row.fn, row.tp], expected, atol=1 + 0.01 * len(test)
        )
        assert (
            [row.n_negative, row.n_positive]
            == [row.tn + row.fp, row.fn + row.tp]
            == list(np.bincount(flags[test]))
        )


def test_svm_grid_search_matches_reference(spark, folder, load):
    ids, points, labels = load("specimens", "label")
    train, test = brute_force.train_test_indices(ids)
    folds_by_class = [
        np.array_split(train[labels[train] == label], 5) for label in np.unique(labels)
    ]
    folds = [np.concatenate(parts) for parts in zip(*folds_by_class)]

    def reference_accuracy(eval_idx, log_c, log_gamma):
        fit_idx = np.setdiff1d(train, eval_idx)
        predictions = brute_force.predict_kernel_svm(
            points[eval_idx],
            points[fit_idx],
            labels[fit_idx],
            10.0**log_c,
            10.0**log_gamma,
        )
        return (predictions == labels[eval_idx]).mean()

    actual = to_sorted_pandas(
        models.svm_grid_search_job(spark, folder), "log_c", "log_gamma", "fold"
    )
    assert_array_equal(actual.n_rows, [len(fold) for fold in folds] * 36)
    by_params = actual.groupby(["log_c", "log_gamma"])
    assert_allclose(actual.mean_accuracy, by_params.accuracy.transform("mean"))
    best_params = by_params.mean_accuracy.first().idxmax()
    assert_array_equal(
        actual.index[actual.is_best], by_params.get_group(best_params).index
    )
    assert_array_equal(actual.test_accuracy.notna(), actual.is_best)
    assert_allclose(
        actual.test_accuracy.dropna(), reference_accuracy(test, *best_params), atol=0.03
    )
    for params in {best_params, (0, -2), (2, -2), (0, -1), (2, -1), (0, 0), (1, 0)}:
        expected = np.mean([reference_accuracy(fold, *params) for fold in folds])
        assert_allclose(by_params.get_group(params).mean_accuracy, expected, atol=0.03)
    for params in product((-2, -1, 0, 2), (0, 1, 2)):
        expected = np.mean([reference_accuracy(fold, *params) for fold in folds])
        assert_allclose(by_params.get_group(params).mean_accuracy, expected, atol=0.01)


def test_svm_gamma_sweep_matches_reference(spark, folder, load):
    ids, points, labels = load("specimens", "label")
    train, test = map(np.sort, brute_force.train_test_indices(ids))
    by_gamma = to_sorted_pandas(
        models.svm_gamma_sweep(spark, folder), "specimen_id"
    ).groupby("log_gamma")
    assert list(by_gamma.groups) == list(range(-3, 3))
    for log_gamma, rows in by_gamma:
        expected = brute_force.predict_kernel_svm(
            points[test], points[train], labels[train], c=1, gamma=10.0**log_gamma
        )
        assert_array_equal(rows[["specimen_id", "label"]].T, [ids[test], labels[test]])
        assert (rows.predicted != expected).sum() <= 1 + 0.01 * len(test)
        assert_allclose(rows.accuracy, (rows.predicted == rows.label).mean())


def test_decision_tree_has_disjoint_leaves_and_near_reference_accuracy(
    spark, folder, load
):
    _, points, labels = load("specimens", "label")
    by_depth = to_sorted_pandas(
        models.decision_tree(spark, folder), "specimen_id"
    ).groupby("max_depth")
    assert list(by_depth.groups) == [1, 2, 9]
    for depth, rows in by_depth:
        leaf_masks = [
            rows.leaf_id.values == leaf_id for leaf_id in rows.leaf_id.unique()
        ]
        assert len(leaf_masks) <= 2**depth
        assert_array_equal(rows.label, labels)
        assert all(
            (rows.predicted[mask] == rows.label[mask].mode().min()).all()
            for mask in leaf_masks
        )
        bounding_boxes = [
            (points[mask].min(axis=0), points[mask].max(axis=0)) for mask in leaf_masks
        ]
        assert all(
            ((a[1] < b[0]) | (b[1] < a[0])).any()
            for a, b in combinations(bounding_boxes, 2)
        )
        assert (rows.predicted == labels).sum() >= brute_force.gini_tree(
            points, labels, depth
        )[0] - 0.02 * len(labels)


def test_tree_explain_reports_class_counts_per_node(spark, folder, load):
    _, points, labels = load("specimens", "label")
    node_masks = {1: np.ones(len(points), bool)}
    for node, rows in to_sorted_pandas(
        models.tree_explain(spark, folder), "node", "label"
    ).groupby("node"):
        mask, split = node_masks.pop(node), rows.iloc[0]
        assert mask.any() and node < 2**10
        assert_array_equal(
            rows.n_rows, [(labels[mask] == label).sum() for label in np.unique(labels)]
        )
        if not np.isnan(split.feature):
            assert len(np.unique(labels[mask])) > 1
            left_mask = points[:, int(split.feature)] <= split.threshold
            node_masks |= {2 * node: mask & left_mask, 2 * node + 1: mask & ~left_mask}
    assert not node_masks


def test_tree_feature_importances_match_reference(spark, folder, load):
    _, gains = brute_force.gini_tree(*load("specimens", "label")[1:])
    actual = to_sorted_pandas(models.tree_feature_importances(spark, folder), "pos")
    assert_allclose(actual.importance.sum(), 1)
    assert_allclose(actual.importance, gains / gains.sum(), atol=0.05)


def test_tree_region_borders_are_grid_points_adjacent_to_another_leaf(
    spark, folder, load
):
    points = load("specimens", "label").points[:, :2]
    x, y = np.meshgrid(
        *np.linspace(
            points.min(0) - points.std() / 2, points.max(0) + points.std() / 2, 1_000
        ).T
    )
    leaf_ids = np.ones((1_000, 1_000), int)
    for node in fit_tree(
        inputs.select_first_two_features(inputs.read_specimens(spark, folder, "label")),
        9,
    ).nodes:
        if node.feature is not None:
            mask = leaf_ids == node.number
            leaf_ids[mask] = 2 * node.number + (
                (x, y)[node.feature][mask] > node.threshold
            )
    padded = np.pad(leaf_ids.T, 1, mode="edge")
    adjacent_leaf_ids = [
        padded[:-2, 1:-1],
        padded[2:, 1:-1],
        padded[1:-1, :-2],
        padded[1:-1, 2:],
    ]
    i, j = np.nonzero((adjacent_leaf_ids != leaf_ids.T).any(axis=0))
    actual = to_sorted_pandas(models.tree_region_borders(spark, folder), "i", "j")
    assert len(actual) >= 2_000
    assert_array_equal(actual[["i", "j", "leaf_id"]].T, [i, j, leaf_ids[j, i]])


def test_full_tree_leaves_are_pure_or_have_identical_features(spark, folder, load):
    ids, points, _ = load("specimens")
    actual = to_sorted_pandas(models.full_tree_job(spark, folder), "specimen_id")
    assert_array_equal(actual.specimen_id, ids)
    paths = sorted(set(actual.leaf_path))
    assert not any(
        next_path.startswith(path) for path, next_path in zip(paths, paths[1:])
    )
    assert sum(Fraction(1, 2 ** len(path)) for path in paths) == 1
    for _, leaf_rows in actual.groupby("leaf_path"):
        train_rows = leaf_rows.dropna()
        assert (leaf_rows.predicted == train_rows.label.mode().min()).all()
        assert (
            train_rows.label.nunique() == 1
            or not np.ptp(points[train_rows.index], axis=0).any()
        )


def test_svm_cross_section_matches_reference(spark, folder, load):
    ids, points, flags = load("specimens", "flagged")
    train = brute_force.train_test_indices(ids)[0]
    line = np.linspace(
        [points[train, :2].min(), 10], [points[train, :2].max(), 10], 100
    )
    expected = brute_force.kernel_margins(
        line, points[train, :2], 2 * flags[train] - 1, c=1, gamma=0.05
    )
    actual = to_sorted_pandas(models.svm_cross_section(spark, folder), "i")
    assert_allclose(actual[["x", "y"]], line, atol=1e-9)
    assert_allclose(actual.decision, expected, atol=0.1, rtol=0.05)
    assert_array_equal(
        actual[["predicted", "predicted_low"]].T,
        [actual.decision > 0, actual.decision > -0.8],
    )


def test_model_selection_scores_each_scaler_and_classifier_on_held_out_folds(
    spark, folder, load
):
    ids, points, flags = load("specimens", "flagged")
    train, test = brute_force.train_test_indices(ids)
    folds = [
        np.concatenate(parts)
        for parts in zip(*(np.array_split(train[flags[train] == c], 5) for c in (0, 1)))
    ]

    def reference_accuracy(eval_idx, scaler, model):
        fit_idx = np.setdiff1d(train, eval_idx)
        scale = {
            "none": 1,
            "standard": points[fit_idx].std(axis=0),
            "minmax": np.ptp(points[fit_idx], axis=0),
        }[scaler]
        scaled = points / scale
        if model == "logistic":
            weights, intercept = brute_force.logistic(scaled[fit_idx], flags[fit_idx])
            return (
                (scaled[eval_idx] @ weights + intercept > 0) == flags[eval_idx]
            ).mean()
        nearest_idx = brute_force.nearest(
            scaled[eval_idx], scaled[fit_idx], int(model.removeprefix("knn_"))
        )
        return (
            (flags[fit_idx][nearest_idx].mean(axis=1) > 0.5) == flags[eval_idx]
        ).mean()

    scores_df, n_jobs = run_with_job_count(
        spark, lambda: models.model_selection_job(spark, folder)
    )
    actual = to_sorted_pandas(scores_df, "scaler", "model", "fold")
    assert n_jobs < 100
    assert_array_equal(actual.n_rows, [len(fold) for fold in folds] * 12)
    assert_allclose(
        actual.accuracy,
        [reference_accuracy(folds[row.fold], *row[1:3]) for row in actual.itertuples()],
    )
    by_pair = actual.groupby(["scaler", "model"])
    assert_allclose(actual.mean_accuracy, by_pair.accuracy.transform("mean"))
    best_pair = by_pair.mean_accuracy.first().idxmax()
    assert_array_equal(actual.index[actual.is_best], by_pair.get_group(best_pair).index)
    assert_array_equal(actual.test_accuracy.notna(), actual.is_best)
    assert_allclose(actual.test_accuracy.dropna(), reference_accuracy(test, *best_pair))


def test_stored_knn_and_tree_predictions_match_reference(spark, folder, load):
    (all_ids, all_points, _), (ids, points, labels) = load("specimens"), load(
        "specimens", "label"
    )
    unlabelled = all_points[~np.isin(all_ids, ids)]
    tree = brute_force.exact_tree(points, labels)
    sq_distances = brute_force.squared_distances(
        *((subset - points.mean(0)) / points.std(0) for subset in (unlabelled, points))
    )
    nearest_idx = sq_distances.argmin(axis=1)
    actual = to_sorted_pandas(models.stored_models_job(spark, folder), "specimen_id")
    assert_array_equal(
        actual.iloc[:, :3].T,
        [np.setdiff1d(all_ids, ids), ids[nearest_idx], labels[nearest_idx]],
    )
    assert_allclose(actual.distance, np.sqrt(sq_distances.min(axis=1)), atol=1e-12)
    assert list(zip(actual.leaf_path, actual.tree_label)) == [
        brute_force.find_leaf(tree, point) for point in unlabelled
    ]


def test_word_weights_are_within_one_percent_of_reference(spark, folder):
    texts = (
        pq.read_table(table_path(folder, "articles"))["text"].drop_null().to_pylist()
    )
    rows = [dict.fromkeys(set(text.split(" ")) - {"", "Java"}, 1) for text in texts]
    words, matrix, expected, _ = brute_force.sparse_ridge(
        rows, np.array(["Java" in text.split(" ") for text in texts]), 1
    )
    actual = to_sorted_pandas(articles.word_weights_job(spark, folder), "word")
    assert (actual.word.tolist(), actual.n_articles.tolist()) == (
        words,
        matrix.sum(axis=0).tolist(),
    )
    assert np.linalg.norm(actual.weight - expected) <= 0.01 * np.linalg.norm(expected)
    for rank_col, sign in (("low_rank", 1), ("high_rank", -1)):
        ranked = actual.dropna(subset=rank_col).sort_values(rank_col)
        assert_array_equal(
            [ranked[rank_col], sign * ranked.weight],
            [range(1, 26), np.sort(sign * actual.weight)[:25]],
        )


def test_pipeline_tuning_scores_match_reference_knn(spark, folder, load):
    ids, points, labels = load("specimens", "label")
    train, test = brute_force.train_test_indices(ids)
    folds = [
        np.concatenate(parts)
        for parts in zip(
            *(np.array_split(train[labels[train] == c], 3) for c in range(3))
        )
    ]

    def reference_accuracy(eval_idx, scaler, k):
        fit_idx = np.setdiff1d(train, eval_idx)
        scaled = points / {"standard": np.std, "minmax": np.ptp}[scaler](
            points[fit_idx], axis=0
        )
        votes = labels[fit_idx][
            brute_force.nearest(scaled[eval_idx], scaled[fit_idx], k)
        ]
        return (
            [np.bincount(row_votes).argmax() for row_votes in votes] == labels[eval_idx]
        ).mean()

    actual = to_sorted_pandas(models.pipeline_tuning_job(spark, folder), "scaler", "k")
    expected = np.array(
        [
            [reference_accuracy(fold, row.scaler, row.k) for fold in folds]
            for row in actual.itertuples()
        ]
    )
    assert_allclose(
        [actual.mean_accuracy, actual.accuracy_std],
        [expected.mean(axis=1), expected.std(axis=1)],
    )
    best = actual.iloc[expected.mean(axis=1).argmax()]
    assert best.is_best and np.isclose(
        best.test_accuracy, reference_accuracy(test, best.scaler, best.k)
    )
