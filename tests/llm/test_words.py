import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.corpus import bounded_sample
from aerotally.llm.ngram_blocks import RADIX, SIGN_BIT, merge_blocks, pack_block, unpack
from aerotally.llm.words import (
    distinct,
    tokenize_normalized,
    shingles,
    tokenize_whitespace,
    split_text_batches,
)
from tests.llm.support import shingle_set
from tests.support import rows

TEXTS = st.lists(st.text("ab \n\t\0é梦\x1c", max_size=40), min_size=1, max_size=6)
WORD_IDS = st.integers(0, RADIX - 1) | st.sampled_from(
    [3, SIGN_BIT + 0x3F58476D1CE4E5B9, -0x1E3779B97F4A7C15]
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_hashes_match_only_for_equal_tokens(texts):
    expected_tokens = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    token_hashes = tokenize_whitespace(pa.array(["skipped", *texts])[1:]).hashes()
    assert token_hashes.sizes().tolist() == [len(tokens) for tokens in expected_tokens]
    token_hash_pairs = set(zip(sum(expected_tokens, []), token_hashes.values.tolist()))
    assert (
        len(token_hash_pairs)
        == len(dict(token_hash_pairs))
        == len(set(token_hashes.values.tolist()))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_python_reference(texts, width):
    shingle_sets = distinct(
        shingles(tokenize_whitespace(pa.array(texts)).hashes(), width)
    )
    assert shingle_sets.sizes().tolist() == [
        len(shingle_set(re.findall(r"[^ \t-\r]+", text), width)) for text in texts
    ]


def test_tokenize_normalized_ignores_case_and_punctuation():
    punctuated_hashes, plain_hashes = (
        tokenize_normalized(
            pa.array(["«Él» dijo:\N{NO-BREAK SPACE}“NO”—42。", "él dijo no 42"])
        )
        .hashes()
        .each()
    )
    assert punctuated_hashes.tolist() == plain_hashes.tolist()


def test_split_text_batches_preserves_all_rows_intact():
    batch = pa.record_batch({"text": ["a" * size for size in (3, 50, 0, 0, 9, 9, 9)]})
    sub_batches = list(split_text_batches([batch], 20))
    assert len(sub_batches) > 1 and pa.concat_batches(sub_batches) == batch


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(WORD_IDS, WORD_IDS, WORD_IDS, st.integers(-(2**40), 2**40))))
def test_trigram_blocks_round_trip_and_sum_on_merge(entries):
    entry_array = np.array(entries, np.int64).reshape(-1, 4)
    block = pack_block(entry_array[:, :3], entry_array[:, 3])
    assert np.column_stack(unpack(block)).tolist() == entry_array.tolist()
    expected = Counter()
    for *trigram, value in entries:
        expected[tuple(trigram)] += 2 * value
    trigrams, sums = merge_blocks([block, block], 3)
    assert sorted(zip(map(tuple, trigrams.tolist()), sums.tolist())) == sorted(
        expected.items()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 40))
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
