import random
import re

import pytest

from aerotally.llm.contamination import (
    ContainmentConfig,
    find_contained_items,
    flag_contamination,
)
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    random_text,
    shingle_set,
    table,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts, items, threshold):
    def to_shingles(text):
        return shingle_set(re.findall(r"\w+", (text or "").lower()), 5)

    item_shingle_sets = [to_shingles(item) for item in items]
    containments = (
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(to_shingles, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if item_shingles
    )
    return [row for row in containments if row[2] >= threshold]


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.5, 1 << 27), (0.8, 100_000)])
def test_containment_search_matches_brute_force(spark, threshold, index_bytes):
    rng = random.Random(1)
    items = [
        random_text(rng, length)
        for length in (2, 5, 6, 9, 14, 20, 36, 60, 130, 300)
        for _ in range(4)
    ] + [None, ""]
    texts = [
        None,
        "",
        items[0],
        f"{random_text(rng, 200_000)} {items[20]}",
        *(random_text(rng, 200) for _ in range(30)),
    ]
    for item in items[:-2]:
        words = item.split()
        first_half = " ".join(words[: len(words) // 2])
        second_half = " ".join(words[len(words) // 2 :])
        variants = [
            item.upper().replace(" ", ",\n"),
            apply_random_edits(rng, item, len(words) // 9),
            f"{second_half} {random_text(rng, 900)} {first_half}",
            first_half,
        ]
        texts += [
            f"{random_text(rng, rng.randint(0, 400))} {variant} {random_text(rng, 50)}"
            for variant in variants
        ]
    matches_df = find_contained_items(
        make_documents_df(spark, texts),
        table(spark, list(enumerate(items)), ITEMS_SCHEMA),
        ContainmentConfig(5, threshold),
        index_bytes,
    )
    assert rows(matches_df) == brute_force_contamination(texts, items, threshold)


def test_flag_contamination_returns_one_row_per_input_row(spark):
    item = random_text(random.Random(2), 20)
    docs = make_documents_df(spark, [(1, item), (1, item), (2, None), (None, "")])
    items = table(spark, [(1, item), (1, item), (None, item)], ITEMS_SCHEMA)
    assert rows(flag_contamination(docs, items)) == [(1, 2, 1, True)] * 2 + [
        (2, 0, 0, False),
        (None, 0, 0, False),
    ]
    assert (
        rows(flag_contamination(docs, items.limit(0)), "contaminated") == [(False,)] * 4
    )
    assert rows(flag_contamination(make_documents_df(spark, []), items)) == []
