import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from aerotally.operators import reshape, similarity
from aerotally.operators.integrity import IntegrityError, check_keys
from aerotally.operators.joins import lookup, many_to_many_join
from aerotally.operators.numbering import add_row_numbers, add_running_total
from aerotally.operators.similarity import similarity_join, similarity_self_join
from aerotally.operators.sketches import find_heavy_hitters
from tests.support import sort_records, rows


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_way, how):
    fact_df = either_way.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 20 END AS key", "id % 7 AS v"
    )
    lookup_df = either_way.createDataFrame(
        [(1, "a"), (1, "b"), (4, "c"), (None, "d"), (99, "e")], "key long, name string"
    )
    assert rows(lookup(fact_df, lookup_df, "key", how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(strained, hot_key):
    session = strained()
    fact_df = session.range(4000).selectExpr(
        f"IF(id % 10 > 0, {hot_key}, id) AS key", "id"
    )
    assert (
        largest_partition_share(
            lookup(fact_df, session.range(4000).toDF("key"), "key", "left")
        )
        < 0.5
    )


def test_many_to_many_join_distributes_hot_key_across_partitions(strained):
    skewed_df = (
        strained().range(200).selectExpr("IF(id < 150, 0, id % 25) AS key", "id")
    )
    left_df = skewed_df.toDF("key", "a")
    right_df = skewed_df.toDF("key", "b")
    joined_df = many_to_many_join(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_row_numbers_are_consecutive_regardless_of_partitioning(either_way):
    codes = [f"{number:x}" for number in range(500)] + ["", "é", "～", "😀"]
    df = either_way.createDataFrame(
        [(code,) for code in codes], "code string"
    ).repartition(7)
    assert rows(add_row_numbers(df, ["code"], "id", start=10), "id", "code") == list(
        enumerate(sorted(codes), 10)
    )


def test_running_total_accumulates_across_blocks(either_way):
    df = either_way.range(60).selectExpr("id % 2 AS key", "id")
    totals_df = add_running_total(
        df, ["key"], floor(col("id") / 7), col("id"), "id", "so_far"
    )
    assert rows(totals_df, "key", "so_far") == [
        (key, total) for key in (0, 1) for total in accumulate(range(key, 60, 2))
    ]


def random_word_sets(seed):
    rng = random.Random(seed)
    return sorted(
        {
            tuple(sorted(rng.sample("abcdefghijkl", rng.randint(0, 9))))
            for _ in range(120)
        }
    )


def brute_force_jaccard_pairs(pairs, threshold):
    scored_pairs = [
        (list(a), list(b), len({*a} & {*b}) / len({*a, *b}))
        for a, b in pairs
        if a and b
    ]
    return sort_records(pair for pair in scored_pairs if pair[2] >= threshold)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.65, 1.0])
def test_similarity_joins_match_brute_force(spark, threshold):
    left_sets = random_word_sets(1)
    right_sets = random_word_sets(2)
    left_df, right_df = (
        spark.createDataFrame(zip(sets), "words array<string>")
        for sets in (left_sets, right_sets)
    )
    assert rows(similarity_self_join(left_df, threshold)) == brute_force_jaccard_pairs(
        combinations(left_sets, 2), threshold
    )
    assert rows(
        similarity_join(left_df, right_df, threshold)
    ) == brute_force_jaccard_pairs(product(left_sets, right_sets), threshold)


def test_heavy_hitters_meet_error_bounds_with_few_counters(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    rng = random.Random(3)
    items = [
        (str(int(rng.paretovariate(0.3))), rng.randint(0, 50)) for _ in range(8000)
    ] + [(None, 30_000)]
    exact_weights = Counter()
    for key, weight in items:
        exact_weights[key] += weight
    df = session.createDataFrame(items, "key string, weight long")
    estimates = dict(
        rows(find_heavy_hitters(df, ["key"], "weight", share=0.04, error=0.02))
    )
    assert len(exact_weights) > 10 / 0.02
    assert {
        key
        for key, weight in exact_weights.items()
        if weight >= 0.04 * exact_weights.total()
    } <= estimates.keys()
    assert all(
        exact_weights[key]
        >= 0.02 * exact_weights.total()
        >= exact_weights[key] - estimates[key]
        >= 0
        for key in estimates
    )


def test_reshape_selects_columns_by_suffix_and_type(spark):
    df = spark.createDataFrame(
        [("a", "b", "c", 1)], "X_CODE string, `X#es` string, `X#en` string, value long"
    )
    assert reshape.drop_columns_by_suffix(df, "#es").columns == [
        "X_CODE",
        "X#en",
        "value",
    ]
    assert reshape.get_string_columns(df, without=["X#en"]) == ["X_CODE", "X#es"]
    assert reshape.slice_cube(df, {"X#es": "b", "value": 1}).count() == 1
    assert rows(
        reshape.add_missing_columns(df, {"value": "long", "more": "long"}),
        "value",
        "more",
    ) == [(1, None)]


def test_missing_column_is_ignored_by_rename_and_rejected_by_drop(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rows(
        reshape.rename_columns(df, {"a": "b", "b": "a", "absent": "c"}), "a", "b"
    ) == [(2, 1)]
    with pytest.raises(KeyError, match="absent"):
        reshape.drop_columns(df, ["a", "absent"])


def test_check_keys_reports_duplicate_and_dangling_keys(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (2, 5)], "id int, parent int")
    check_keys("fine", df, ["id", "parent"], {"parent": spark.range(6)})
    with pytest.raises(IntegrityError, match='duplicate key {"id":1'):
        check_keys("repeated", df, ["id"])
    with pytest.raises(IntegrityError, match='dangling key .*"value":5'):
        check_keys("orphaned", df, ["id", "parent"], {"parent": spark.range(2)})


def test_similarity_join_prunes_low_overlap_candidates(spark, monkeypatch):
    rng = random.Random(4)
    left_sets, right_sets = (
        [sorted(map(str, rng.sample(range(300), 20))) for _ in range(300)]
        for _ in range(2)
    )
    left_sets.append(sorted(map(str, range(3000))))
    right_sets += [left_sets[0][4:], left_sets[-1][1800:]]
    left_df, right_df = (
        spark.createDataFrame(zip(sets), "words array<string>")
        for sets in (left_sets, right_sets)
    )
    candidate_counts = []

    def lookup_spy(facts, table, on, how="inner"):
        if on == "_short_set":
            candidate_counts.append(facts.count())
        return lookup(facts, table, on, how)

    monkeypatch.setattr(similarity, "lookup", lookup_spy)
    assert rows(similarity_join(left_df, right_df, 0.4), "similarity") == [
        (0.4,),
        (0.8,),
    ]
    assert 2 <= sum(candidate_counts) < 20
