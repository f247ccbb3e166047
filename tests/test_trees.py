import math
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from corvane import settings
from corvane.functions.prices import PRICE_FEATURES
from corvane.operators.trees.fitting import fit_tree, grow_trees
from corvane.operators.trees.points import grow_subtrees
from corvane.operators.trees.scoring import TreeScorer
from corvane.operators.trees.sorted_blocks import SortedBlocks
from corvane.plans import prices, trees
from corvane.sources.csv_files import write_csv
from corvane.sources.tables import local_table, read_table, write_table
from tests import brute_force
from tests.odd_tables import EDGE_CASE_ROWS, write_tables
from tests.support import (
    assert_same_rows,
    configured,
    get_file_mtimes,
    get_sorted_rows,
    load_valid_bars,
)


def build_training_data(spark, rows):
    feature_cols = [f"f{i}" for i in range(len(rows[0]) - 1)]
    schema = ", ".join([*(f"{name} double" for name in feature_cols), "label int"])
    return local_table(spark, rows, schema), feature_cols, "label"


def shape(node: brute_force.Node, feature_cols) -> tuple:
    if node.feature is None:
        return node.node_id, node.depth, None, None, None, None
    return (
        *node[:2],
        feature_cols[node.feature],
        node.threshold,
        node.left_id,
        node.left_id + 1,
    )


def prediction(node: brute_force.Node) -> int | None:
    return node.majority if node.feature is None else None


def assert_tree_matches_reference(spark, rows, n_classes=2, **tree_params):
    df, feature_cols, label_col = build_training_data(spark, rows)
    expected = [
        (
            *shape(node, feature_cols),
            [node.labels[i] for i in range(n_classes)],
            prediction(node),
        )
        for node in brute_force.tree(rows, **tree_params)
    ]
    assert_same_rows(
        fit_tree(df, feature_cols, label_col, n_classes=n_classes, **tree_params),
        expected,
    )


def compute_accuracy(nodes, bars) -> float:
    return sum(
        brute_force.find_leaf(nodes, bar.point).majority == bar.trend for bar in bars
    ) / len(bars)


def test_node_is_split_even_with_zero_gain(spark):
    xor_rows = [(0.0, 0.0, 0), (0.0, 1.0, 1), (1.0, 0.0, 1), (1.0, 1.0, 0)]
    nodes_df = fit_tree(*build_training_data(spark, xor_rows)).select(
        "node_id", "feature", "prediction"
    )
    assert [row[1:] for row in get_sorted_rows(nodes_df)] == [
        *[("f0", None), ("f1", None), ("f1", None)],
        *[(None, 0), (None, 1), (None, 1), (None, 0)],
    ]


def test_equal_features_with_mixed_labels_produce_leaf(spark):
    nodes_df = fit_tree(*build_training_data(spark, [(0.0, 1), (-0.0, 0)]))
    assert get_sorted_rows(nodes_df) == [(0, 0, None, None, None, None, [1, 1], 0)]


@pytest.mark.parametrize("row", [(math.nan, 0), (None, 0), (math.inf, 1), (1.0, 2)])
def test_invalid_training_rows_are_rejected(spark, row):
    with pytest.raises(PySparkException, match="must"):
        fit_tree(*build_training_data(spark, [row]))


@pytest.mark.parametrize("task_rows", [10_000, 40], ids=["in a task", "across tasks"])
def test_multiclass_tree_with_tied_feature_values_matches_reference(spark, task_rows):
    rng = random.Random(4)
    points = [
        tuple(float(rng.randrange(cardinality)) for cardinality in (2, 6, 9))
        for _ in range(400)
    ]
    rows = [(*point, rng.choice([int(sum(point)) % 3] * 3 + [0])) for point in points]
    with configured(spark, {settings.TASK_ROWS: task_rows}):
        assert_tree_matches_reference(
            spark, rows, n_classes=3, max_depth=7, min_samples_split=5
        )


def test_distributed_split_tie_breaking_matches_reference(spark):
    checkerboard_rows = [
        (float(x), float(y), (x + y) % 2) for x in range(6) for y in range(6)
    ]
    with configured(spark, {settings.TASK_ROWS: 24}):
        assert_tree_matches_reference(spark, checkerboard_rows)


def test_deep_distributed_tree_needs_far_fewer_scans_than_levels(spark, monkeypatch):
    rng = random.Random(1)
    open_prices = [rng.uniform(0, 300) for _ in range(3_000)]
    bars = [
        (round(price, 1), round(price + rng.gauss(0, 0.5), 1)) for price in open_prices
    ]
    scan_depths = []
    original_search = SortedBlocks.search

    def search_spy(blocks, boxes):
        scan_depths.append(max(len(box.path) for box in boxes))
        return original_search(blocks, boxes)

    monkeypatch.setattr(SortedBlocks, "search", search_spy)
    with configured(spark, {settings.TASK_ROWS: 1_500}):
        assert_tree_matches_reference(
            spark,
            [(open_, close, int(close > open_)) for open_, close in bars],
            max_depth=30,
        )
    assert max(scan_depths) == 29 and len(scan_depths) <= 6


@pytest.mark.parametrize("broadcast_rows", [100, 2], ids=["broadcast", "joined"])
def test_scoring_uses_observed_values_as_thresholds(spark, broadcast_rows):
    train_rows = [(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1), (5.0, 0)]
    nodes_df = write_table(fit_tree(*build_training_data(spark, train_rows)), None)
    expected = [(-9.0, 0, 1), (2.0, 0, 1), (2.25, 1, 2), (4.5, 0, 2)]
    expected += [(value, None, None) for value in (None, math.nan, -math.inf)]
    test_df = local_table(spark, [row[:1] for row in expected], "f0 double")
    with configured(spark, {settings.BROADCAST_ROWS: broadcast_rows}):
        assert_same_rows(TreeScorer(nodes_df, ["f0"]).predict(test_df), expected)


def test_stored_trend_tree_matches_reference(spark, small_dir):
    expected = [
        (
            *shape(node, PRICE_FEATURES),
            node.labels.total(),
            node.labels[1],
            prediction(node),
        )
        for node in brute_force.tree([bar.point for bar in load_valid_bars(small_dir)])
    ]
    assert_same_rows(trees.trend_tree_nodes(spark, small_dir), expected)


def split_by_latest_delivery(data_dir):
    bars = load_valid_bars(data_dir)
    latest_delivery_no = max(bar.delivery_no for bar in bars)
    earlier_bars = [bar for bar in bars if bar.delivery_no < latest_delivery_no]
    return earlier_bars, [bar for bar in bars if bar.delivery_no == latest_delivery_no]


def test_latest_delivery_predictions_match_reference(spark, small_dir):
    train, test = split_by_latest_delivery(small_dir)
    nodes = brute_force.tree([bar.point for bar in train])
    leaves = [brute_force.find_leaf(nodes, bar.point) for bar in test]
    expected = [
        (bar.arrival_id, bar.trend, leaf.majority, leaf.depth)
        for bar, leaf in zip(test, leaves)
    ]
    assert_same_rows(trees.trend_tree_predictions(spark, small_dir), expected)


def test_depth_tuning_matches_separate_fits(spark, small_dir):
    train, test = split_by_latest_delivery(small_dir)
    scores = []
    for depth in (5, 10, 20, 40, 80):
        nodes = brute_force.tree([bar.point for bar in train], depth)
        scores.append(
            (
                depth,
                len(nodes),
                compute_accuracy(nodes, train),
                compute_accuracy(nodes, test),
            )
        )
    best = max(scores, key=lambda row: row[3])
    expected = [(*row, row is best) for row in scores]
    assert_same_rows(trees.trend_tree_depth_tuning(spark, small_dir), expected)


@pytest.mark.parametrize(
    "job", [trees.trend_tree_predictions, trees.trend_tree_depth_tuning]
)
def test_single_delivery_returns_empty_result(spark, tmp_path, job):
    bars = [bar for bar in EDGE_CASE_ROWS["price_bars"] if bar[1] == 1]
    assert job(spark, write_tables(tmp_path, price_bars=bars)).isEmpty()


def test_per_ticker_trees_match_reference_on_skewed_data(spark, tmp_path):
    rng = random.Random(6)
    bars = [
        (
            500 + i,
            1,
            None,
            rng.randrange(30) / 2,
            None,
            None,
            rng.randrange(30) / 2,
            None,
            symbol,
        )
        for i, symbol in enumerate(rng.choices(["hot"] * 8 + list("ABCD"), k=400))
    ]
    data_dir = write_tables(tmp_path, price_bars=bars + EDGE_CASE_ROWS["price_bars"])
    bars_by_ticker, expected = defaultdict(list), []
    for bar in load_valid_bars(data_dir):
        bars_by_ticker[bar.ticker].append(bar)
    for ticker, history in bars_by_ticker.items():
        if ticker is not None and len(history) > 1:
            n_test = math.ceil(len(history) / 5)
            train, test = history[:-n_test], history[-n_test:]
            nodes = brute_force.tree([bar.point for bar in train])
            sizes = len(train), n_test, len(nodes), nodes[-1].depth
            expected.append((ticker, *sizes, compute_accuracy(nodes, test)))
    with configured(spark, {settings.TASK_ROWS: 100}):
        assert_same_rows(trees.ticker_trend_trees(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_forecast_trains_only_on_data_before_cutoff(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_key_filter = (
        "ticker IS NOT NULL AND try_cast(bar_date AS DATE)::VARCHAR = bar_date"
    )
    latest_by_key = {
        (bar.ticker, bar.bar_date): bar
        for bar in load_valid_bars(data_dir, valid_key_filter)
    }
    bars = [latest_by_key[key] for key in sorted(latest_by_key)]
    pairs = [
        (bar, next_bar)
        for bar, next_bar in zip(bars, bars[1:])
        if bar.ticker == next_bar.ticker
    ]
    train_rows = [
        (*bar.point[:2], next_bar.trend)
        for bar, next_bar in pairs
        if next_bar.bar_date < "2022-08-01"
    ]
    nodes = brute_force.tree(train_rows, max_depth=5)
    expected = [
        (
            bar.ticker,
            bar.bar_date,
            next_bar.bar_date,
            next_bar.trend,
            brute_force.find_leaf(nodes, bar.point).majority,
        )
        for bar, next_bar in pairs
        if next_bar.bar_date >= "2022-08-01"
    ]
    assert expected
    assert_same_rows(trees.next_bar_trend_forecast(spark, data_dir), expected)


def test_cut_points_produce_equal_frequency_bins(spark, medium_dir):
    bars = load_valid_bars(medium_dir)
    cut_points = get_sorted_rows(prices.price_cut_points_approx(spark, medium_dir))
    assert len(cut_points) == 2 * 31
    for feature, cut_no, value, n in cut_points:
        values = [bar.point[PRICE_FEATURES.index(feature)] for bar in bars]
        min_rank = sum(other < value for other in values) + 1
        tolerance = 0.001 * n + 1
        assert n == len(bars) and value in values
        assert (
            min_rank - tolerance
            <= cut_no * n / 32
            <= min_rank + values.count(value) - 1 + tolerance
        )


def test_binned_tree_node_counts_match_unbinned_bars(spark, medium_dir):
    nodes = sorted(trees.trend_tree_binned(spark, medium_dir).collect())
    bars_by_node = {0: load_valid_bars(medium_dir)}
    for node in nodes:
        bars = bars_by_node[node.node_id]
        assert (node.n_bars, node.n_rising) == (
            len(bars),
            sum(bar.trend for bar in bars),
        )
        if node.feature:
            feature_idx = PRICE_FEATURES.index(node.feature)
            bars_by_node[node.left_id] = [
                bar for bar in bars if bar.point[feature_idx] <= node.threshold
            ]
            bars_by_node[node.right_id] = [
                bar for bar in bars if bar.point[feature_idx] > node.threshold
            ]
    for feature in PRICE_FEATURES:
        assert len({node.threshold for node in nodes if node.feature == feature}) <= 31
    majority_counts = [
        max(node.n_rising, node.n_bars - node.n_rising) for node in nodes
    ]
    n_correct = sum(n for n, node in zip(majority_counts, nodes) if not node.feature)
    assert n_correct - majority_counts[0] >= 0.03 * nodes[0].n_bars


def test_training_from_price_files_reports_holdout_accuracy(
    spark, small_dir, odd_dir, tmp_path
):
    feed_dir, labelled_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("feed", "out", "checkpoint")
    )
    bars_df, edge_case_df = (
        read_table(spark, data_dir, "price_bars") for data_dir in (small_dir, odd_dir)
    )
    write_csv(bars_df.union(edge_case_df).drop("arrival_id", "delivery_no"), feed_dir)
    rows = trees.train_trend_tree(
        spark, feed_dir, labelled_dir, checkpoint_dir
    ).collect()
    points = [
        bar.point for bar in load_valid_bars(small_dir) + load_valid_bars(odd_dir)
    ]
    assert sorted(row[2:5] for row in rows) == sorted(points)
    nodes = brute_force.tree([row[2:5] for row in rows if row.split == "train"])
    assert all(
        row.prediction == brute_force.find_leaf(nodes, row[2:4]).majority
        for row in rows
    )
    is_correct = [row.prediction == row.trend for row in rows if row.split == "test"]
    assert len(is_correct) == math.ceil(len(rows) / 5)
    assert {row.accuracy_pct for row in rows} == {
        100 * sum(is_correct) / len(is_correct)
    }


def test_scoring_new_deliveries_does_not_modify_saved_tree(spark, odd_dir, tmp_path):
    tree_dir, feed_dir, output_dir = (
        tmp_path / name for name in ("tree", "feed", "scored")
    )
    for delivery_no, text in {
        4: "d,1,,,2,,A\nd,3,,,2,,A\nd,,,,2,,A\n",
        5: "d,NaN,,,1,,B\n",
    }.items():
        (feed_dir / f"delivery_no={delivery_no}").mkdir(parents=True)
        (feed_dir / f"delivery_no={delivery_no}" / "bars.csv").write_text(
            f"D,O,H,L,C,V,N\n{text}"
        )
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        trees.score_price_files(spark, str(tree_dir), str(feed_dir), str(output_dir))
    (root,) = trees.trend_tree_nodes(
        spark, odd_dir, str(tree_dir), min_samples_split=1_000
    ).collect()
    mtimes_before = get_file_mtimes(tree_dir)
    report_df = trees.score_price_files(
        spark, str(tree_dir), str(feed_dir), str(output_dir)
    )
    assert get_sorted_rows(report_df) == [
        (4, 3, 2, 2 * root.prediction, 1, 50.0),
        (5, 1, 0, 0, 0, None),
    ]
    assert (
        spark.read.parquet(str(output_dir)).count() == 4
        and get_file_mtimes(tree_dir) == mtimes_before
    )


def test_large_nodes_are_searched_in_batches_under_low_broadcast_limit(spark):
    checkerboard_rows = [
        (float(x), float(y), (x // 4 + y // 4) % 2) for x in range(8) for y in range(8)
    ]
    with configured(spark, {settings.TASK_ROWS: 20, settings.BROADCAST_ROWS: 2}):
        assert_tree_matches_reference(spark, checkerboard_rows, max_depth=5)


def test_task_grows_subtrees_in_bounded_batches(spark, monkeypatch):
    def grow_with_size_limit(x, *args):
        if x.shape[1] >= 40:
            raise MemoryError(f"{x.shape[1]} points at once")
        return grow_subtrees(x, *args)

    monkeypatch.setattr(
        "corvane.operators.trees.fitting.grow_subtrees", grow_with_size_limit
    )
    rows = [(tree_id, float(x), int(x > 8)) for tree_id in range(30) for x in range(18)]
    df = local_table(spark, rows, "own int, f0 double, label int")
    small_batch_conf = {
        settings.TASK_ROWS: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 12,
    }
    with configured(spark, small_batch_conf):
        nodes = get_sorted_rows(
            grow_trees(df, ["f0"], "label", group="own").select("path", "counts")
        )
    assert nodes == [("", [9, 9])] * 30 + [("0", [9, 0])] * 30 + [("1", [0, 9])] * 30


def test_arrow_batch_size_is_reduced_only_during_block_scans(spark, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    observed_limits = set()
    original_search = SortedBlocks.search

    def search_spy(blocks, boxes):
        observed_limits.add(spark.conf.get(conf_key, None))
        return original_search(blocks, boxes)

    monkeypatch.setattr(SortedBlocks, "search", search_spy)
    with configured(spark, {settings.TASK_ROWS: 20, conf_key: 1 << 26}):
        spark.conf.unset(conf_key)
        assert_tree_matches_reference(
            spark, [(float(x), int(x > 8)) for x in range(30)]
        )
        assert (
            observed_limits == {str(1 << 20)} and spark.conf.get(conf_key, None) is None
        )
