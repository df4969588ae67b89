import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerotally.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    discounts,
    fit_trigram_model,
    compute_perplexities,
)
from aerotally.llm.quality import classify_quality
from tests.llm.support import WORDS, make_documents_df, table
from tests.support import rows


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing, following the textbook definition."""

    def __init__(self, texts):
        self.words = {word for text in texts for word in (text or "").split()}
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        for context_length in (2, 1, 0):
            self.discounts[context_length] = discounts(
                list(counts.values()).count(frequency) for frequency in (1, 2, 3, 4)
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(word if word in self.words else "<unk>" for word in (text or "").split()),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def chance(self, context, word):
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 2)
        )
        if not (counts := self.following.get(context)):
            return lower_order_prob
        word_discounts = {
            next_word: self.discounts[len(context)][min(count, 3)]
            for next_word, count in counts.items()
        }
        return (
            counts.get(word, 0)
            - word_discounts.get(word, 0)
            + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.trigrams(text))
        probs = {ngram: self.chance(ngram[:2], ngram[2]) for ngram in ngram_counts}
        return math.exp(
            -sum(
                count * math.log(probs[ngram]) for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )


def random_sentence(rng, length, words=WORDS[:400]):
    return " ".join(
        rng.choices(
            words, [1 / rank**1.2 for rank in range(1, len(words) + 1)], k=length
        )
    )


def test_discounts_match_published_estimates():
    np.testing.assert_allclose(discounts([100, 50, 20, 10]), [0, 0.5, 1.4, 2.0])
    assert tuple(discounts([9, 0, 0, 0])[1:]) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("listed_words", [0, 30, 1000])
def test_sharded_perplexities_match_reference_for_any_word_list_size(
    spark, listed_words
):
    rng = random.Random(1)
    training_texts = [
        None,
        "",
        *(random_sentence(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    texts = [
        None,
        "",
        "unseen words only",
        training_texts[5],
        "ka lo " * 300_000,
        *(random_sentence(rng, 30) for _ in range(20)),
    ]
    reference = ReferenceKneserNey(training_texts)
    vocab = [*reference.words, "<unk>", "</s>"]
    assert sum(
        reference.chance(tuple(WORDS[:2]), word) for word in vocab
    ) == pytest.approx(1)
    model = fit_trigram_model(
        make_documents_df(spark, training_texts), listed_words, shard_words=700
    )
    assert model.counts.select("shard").distinct().count() > 5
    actual = rows(
        compute_perplexities(
            make_documents_df(spark, texts), model, waves=2, task_words=100_000
        ),
        "doc_id",
        "perplexity",
    )
    np.testing.assert_allclose(
        [score for _, score in actual],
        [reference.perplexity(text) for text in texts],
        rtol=1e-5,
    )


def test_filters_low_quality_documents_with_per_language_thresholds(spark):
    rng = random.Random(2)
    vocab_by_lang = {"aa": WORDS[:20], None: WORDS[500:1200]}
    training_texts = [
        random_sentence(rng, 80, vocab)
        for vocab in vocab_by_lang.values()
        for _ in range(60)
    ]
    samples = [
        (
            random_sentence(rng, 80, vocab).replace(" ", "!! " if i % 10 == 0 else " "),
            lang,
        )
        for lang, vocab in vocab_by_lang.items()
        for i in range(50)
    ]
    records = [
        (doc_id, *sample)
        for doc_id, sample in enumerate([*samples, (None, "aa"), (" ", "blank")])
    ]
    docs = table(
        spark,
        [*records, *records, (None, "", None)],
        "doc_id long, text string, lang string",
    )
    classified_df = classify_quality(docs, make_documents_df(spark, training_texts))
    assert rows(classified_df.where("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(100) if doc_id % 10 for _ in range(2)
    ]
    assert classified_df.where("NOT kept").count() == 25
    thresholds = dict(rows(classified_df, "lang", "threshold"))
    assert thresholds["aa"] < thresholds["und"] / 2 and thresholds["blank"] is None


def test_empty_training_corpus_gives_constant_perplexity(spark):
    model = fit_trigram_model(make_documents_df(spark, []))
    assert (
        rows(
            compute_perplexities(make_documents_df(spark, ["a b", ""]), model, waves=1),
            "perplexity",
        )
        == [pytest.approx((2,))] * 2
    )
    assert (
        rows(compute_perplexities(make_documents_df(spark, []), model, waves=1)) == []
    )
