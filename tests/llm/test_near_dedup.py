import math
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from corvane import settings
from corvane.llm import embedding_dedup, jobs, jobs_sql, simhash
from corvane.llm.embedding_dedup import SimilaritySearchConfig, find_duplicate_vectors
from corvane.llm.support.components import with_components
from corvane.llm.tables import read_corpus_table
from corvane.sources.tables import table_path
from corvane.workspace import Stored
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    tokenise_lower,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    configured,
    list_materialized_tables,
    run_sql,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def groups(n_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def reference_simhash(text):
    words = tokenise_lower(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_radius(fingerprints, radius):
    pairs = ((a, b) for a in range(len(fingerprints)) for b in range(a))
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def reference_near_duplicates(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = groups(len(rows), pairs_within_radius(fingerprints, 2))
    for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots):
        ids = [
            row[0]
            for row, other in zip(rows, roots)
            if other == root and row[0] is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def test_finds_components_of_chain_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(nodes[:50], nodes[1:51]),
        *((nodes[60], other) for other in nodes[61:110]),
    ]
    with configured(spark, {settings.TASK_ROWS: 25}):
        members = Stored(
            table(spark, [(n, n) for n in nodes], "id long, node long"), "members"
        )
        result_df = with_components(
            members, table(spark, edges, "node long, root long"), "id"
        )
        assert_same_rows(
            result_df.select("id", "component_id"), enumerate(groups(120, edges))
        )


def test_simhash_job_matches_brute_force(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in reference_near_duplicates(rows)
    ]
    assert_same_rows(jobs.near_copy_groups(spark, small_dir), expected)
    assert any(doc_id != min_id for doc_id, _, min_id in expected)


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark, small_batches):
    long_text = random_text(3_000, seed=5, vocabulary=50_000)
    rows = EDGE_CASE_ROWS + [
        (n, f"{long_text} {random_text(n % 5, seed=n)}") for n in range(12)
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "fingerprint", "name", "component_id"
    )
    expected = list(reference_near_duplicates(rows))
    actual = simhash.find_near_duplicates(docs_df).collect()
    assert_same_rows(
        [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in actual], expected
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    roots = groups(len(rows), pairs_within_radius([fp for _, fp, _ in expected], 2))
    retained_indices = [
        rows.index((row.doc_id, row.text)) for row in deduped_df.collect()
    ]
    assert sorted(roots[n] for n in retained_indices) == sorted(set(roots))
    assert all(expected[n][0] == expected[n][2] for n in retained_indices)


@pytest.mark.parametrize(("radius", "copy_cost"), [(2, 300), (2, 0.001), (5, 1)])
def test_tiling_preserves_components_for_any_bit_segmentation(
    spark, monkeypatch, radius, copy_cost
):
    monkeypatch.setattr(simhash, "_COMPARISONS_PER_COPY", copy_cost)
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = list(set(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes = Stored(
        table(spark, [(value,) for value in signed_fingerprints], "node long"), "nodes"
    )
    edges = simhash.link_similar_fingerprints(nodes, radius, tile_rows=16).collect()
    actual = groups(
        len(fingerprints), [map(signed_fingerprints.index, edge) for edge in edges]
    )
    assert actual == groups(
        len(fingerprints), pairs_within_radius(fingerprints, radius)
    )


def make_clustered_vectors(n_clusters, cluster_size, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.standard_normal((n_clusters, 32)), cluster_size, axis=0)
    return rng.permutation(
        centres + spread * rng.standard_normal(centres.shape)
    ).astype(np.float32)


def test_embedding_job_matches_reference_sql(spark, tmp_path):
    vectors = make_clustered_vectors(30, 10, 0.15).tolist()
    rows = [
        (n, vector, n % 3 or None) for n, vector in enumerate(vectors + vectors[:30])
    ]
    table(spark, rows, VECTOR_SCHEMA).write.parquet(table_path(tmp_path, "embeddings"))
    tables_before = list_materialized_tables(spark)
    result_df = jobs.embedding_duplicates(spark, tmp_path)
    input_dirs = {file.split("/")[-2] for file in result_df.inputFiles()}
    assert {
        path.name for path in list_materialized_tables(spark) - tables_before
    } <= input_dirs
    actual = result_df.toArrow()
    assert_same_rows(actual, run_sql(jobs_sql.EMBEDDING_DUPLICATES, tmp_path))
    assert not all(actual["kept"].to_pylist())


@pytest.mark.parametrize("tile_rows", [12, 200])
def test_recall_near_similarity_threshold_across_tile_sizes(spark, tile_rows):
    vectors = make_clustered_vectors(60, 10, 0.27)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected_degrees = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    df = table(
        spark, [(n, v, None) for n, v in enumerate(vectors.tolist())], VECTOR_SCHEMA
    )
    result_df = find_duplicate_vectors(
        df, SimilaritySearchConfig(recall=0.99, tile_rows=tile_rows), within=None
    )
    actual_degrees = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.98 * expected_degrees.sum() > 1_000


def test_dense_cluster_degrees_are_exact_with_border_points_duplicates_and_labels(
    spark,
):
    cluster_sets = [
        make_clustered_vectors(2, 60, spread) for spread in (0.02, 0.19, 0.3)
    ]
    vectors = np.concatenate(
        [
            *cluster_sets,
            cluster_sets[0][:30],
            make_clustered_vectors(40, 2, 0.1, seed=1),
        ]
    )
    labels = np.arange(len(vectors)) % 7 // 5
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = groups(len(vectors), zip(*np.nonzero(adjacency)))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    df = table(spark, [*rows, (-1, [1.0, 2.0], 0)], VECTOR_SCHEMA)
    result_df = find_duplicate_vectors(
        df, SimilaritySearchConfig(recall=1 - 1e-9, tile_rows=16)
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(roots)
    ]
    assert_same_rows(result_df, [*expected, (-1, 0, -1, True)])


def test_dense_cluster_cost_scales_linearly_with_size(spark, monkeypatch):
    original_planner = embedding_dedup._meetings
    replication_factors = []

    def record_replication(assignments, tile_rows):
        comparisons_df = original_planner(assignments, tile_rows)
        replication_factors.append(comparisons_df.count() / assignments.rows)
        return comparisons_df

    monkeypatch.setattr(embedding_dedup, "_meetings", record_replication)
    vectors = [
        *make_clustered_vectors(1, 3_000, 0.05).tolist(),
        *make_clustered_vectors(9, 1, 0, 1).tolist(),
    ]
    df = table(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    result_df = (
        find_duplicate_vectors(df, SimilaritySearchConfig(tile_rows=64))
        .groupBy("n_links")
        .count()
    )
    assert_same_rows(result_df, [(2_999, 3_000), (0, 9)])
    assert replication_factors[0] < 2


def test_collision_threshold_rejects_nearly_all_unrelated_pairs():
    vectors = make_clustered_vectors(300, 1, 0)
    config = SimilaritySearchConfig()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.triu(
            config.collisions(unit_vectors, unit_vectors) >= config.min_collisions, 1
        ).mean()
        < 0.001
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    cases = [
        ((5, [1.0, 0.0], 1), (4, 3, False)),
        ((5, [1.0, 0.0], 1), (4, 3, False)),
        ((3, [1e300, 1e298], 1), (4, 3, True)),
        ((4, [1e-300, 0.0], 1), (4, 3, False)),
        ((None, [2.0, 0.0], 1), (4, 3, False)),
        ((None, [0.0, 1.0], 1), (0, None, False)),
        ((6, [1.0, 0.0, 0.0], 1), (0, 6, True)),
        ((7, [1.0, 0.0], 2), (0, 7, True)),
        ((8, [1.0, 0.0], None), (0, 8, True)),
        ((9, [1.0, 0.0], None), (0, 9, True)),
    ]
    df = table(
        spark,
        rows + [row for row, _ in cases],
        VECTOR_SCHEMA.replace("float", "double"),
    )
    result_df = find_duplicate_vectors(
        add_conflicting_columns(df, "group", "n_links", "kept")
    )
    assert_same_rows(result_df, expected + [(row[0], *result) for row, result in cases])


def test_empty_input(spark):
    assert find_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []
