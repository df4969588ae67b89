import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aerotally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_min_max_signatures,
    near_duplicates,
)
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    random_text,
    shingle_set,
)
from tests.support import rows


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets = [
        shingle_set(
            re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), shingle_size
        )
        for text in texts
    ]
    components = list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            left_set
            and components[left_id] != components[right_id]
            and len(left_set & right_set) >= threshold * len(left_set | right_set)
        ):
            merged = {components[left_id], components[right_id]}
            components = [
                min(merged) if component_id in merged else component_id
                for component_id in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(components)
    ]


def make_near_duplicate_corpus(rng):
    """Generate texts with near-threshold clusters, an edit chain, shared boilerplate, exact duplicates and edge cases."""
    base = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 120)]
    variant = apply_random_edits(rng, base, 9)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, rng.choice([base, variant]), rng.randint(1, 5))
        for _ in range(200)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(3, 30))}" for _ in range(120)
    ]
    long_text = random_text(rng, 120_000)
    texts += [*chain, *[random_text(rng, 40)] * 60, long_text, long_text + " more"]
    texts += [
        None,
        "",
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        "two one",
        "É",
        "é",
        "a " * 99,
        "a a a",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_corpus(random.Random(1))
    clusters_df = near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert rows(clusters_df) == brute_force_clusters(texts, 3, Fraction(85, 100))


def test_clusters_match_brute_force_with_small_blocks_and_no_broadcast(
    strained, monkeypatch
):
    monkeypatch.setattr("aerotally.llm.near_duplicates.BLOCK_SETS", 8)
    monkeypatch.setattr("aerotally.llm.near_duplicates.PRODUCT_COLUMNS", 50)
    texts = make_near_duplicate_corpus(random.Random(2))[:150]
    assert rows(
        near_duplicates(make_documents_df(strained(), texts))
    ) == brute_force_clusters(texts, 5, Fraction(4, 5))


def test_finds_sparse_matches_among_many_pairs_just_below_threshold(spark):
    rng = random.Random(3)
    base = random_text(rng, 150)
    texts = [
        apply_random_edits(rng, base, rng.choice([2, 3, 3, 4, 4, 4, 4, 4]))
        for _ in range(800)
    ]
    expected = brute_force_clusters(texts, 3, Fraction(85, 100))
    assert 100 < sum(is_kept for *_, is_kept in expected) < 700
    assert (
        rows(
            near_duplicates(make_documents_df(spark, texts), SimilarityConfig(3, 0.85))
        )
        == expected
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[start:end]) for start, end in ((0, 24), (0, 20), (5, 24))
    )
    edge_cases = [
        (4, None),
        (4, None),
        (None, full_text),
        (5, "first text"),
        (5, "second text"),
    ]
    docs = make_documents_df(
        spark,
        [
            (1, full_text),
            (1, full_text),
            (2, at_threshold),
            (3, below_threshold),
            *edge_cases,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [(1,), (3,), (4,), (5,), (5,), (None,)]


def test_empty_input_returns_no_clusters(spark):
    assert rows(near_duplicates(make_documents_df(spark, []))) == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(400)]
    shingle_sets = SimilarityConfig(shingle_words=1).sets(
        pa.array([" ".join(words[:300]), " ".join(words[100:])])
    )
    left_signature, right_signature = compute_min_max_signatures(shingle_sets, 4000)
    np.testing.assert_allclose(
        (left_signature == right_signature).mean(axis=0), 0.5, atol=0.03
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="range"):
        SimilarityConfig(threshold=0)
