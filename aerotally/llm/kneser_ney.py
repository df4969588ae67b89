"""A word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-gram counts are stored unpruned in shards whose number scales with the training corpus, so no machine holds the full
model. As in Brants et al. ("Large Language Models in Machine Translation", 2007), each trigram is co-located with the
lower-order n-grams it backs off to, so scoring it takes a single join. The shard key is the middle word. To limit skew,
a frequent middle word is salted across several shards by the first word, and its bigrams are replicated to each.

Every word is modelled, regardless of how many there are. The most frequent, up to about two million, form the
vocabulary: they get compact IDs and their statistics are broadcast. Out-of-vocabulary (OOV) words are identified by
hash, and their statistics are joined to the shards whose bigrams contain them. The vocabulary size affects shuffle
volume but not the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from aerotally.llm.corpus import language_or_default, map_text_batches, text_or_empty
from aerotally.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    FIRST,
    LAST,
    MIDDLE,
    RADIX,
    SIGN_BIT,
    merge_blocks,
    partition_by_shard,
    context_bigrams,
    find_run_starts,
    compute_ngram_keys,
    suffix_bigrams,
    look_up,
    pack_block,
    sum_by_ngram,
    unpack,
)
from aerotally.llm.shard_join import join_shards
from aerotally.llm.words import (
    RaggedArray,
    bounds_from_sizes,
    mix64,
    concat_ranges,
    tokenize_whitespace,
    split_text_batches,
)
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import measure, scratch, stage
from aerotally.operators.reshape import union_all
from aerotally.session import (
    register_pickle_by_value,
    get_parallelism,
    with_default_conf,
)

register_pickle_by_value(__name__)

UNKNOWN, START, END, FIRST_WORD = range(4)
MAX_VOCABULARY_SIZE = RADIX - FIRST_WORD
WORD_STAT_COLUMNS = ("chance", "total", "backoff")
# Used when the corpus is too small and the estimated discounts are undefined or out of range.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Number of words that a task sorts and partitions per batch.
BATCH_WORDS = 1_000_000
# Surprisal is quantized to multiples of this step so that results do not depend on summation order.
NATS_PER_STEP = 2.0**-24
EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Vocabulary(NamedTuple):
    """Sorted ``hashes`` and ``ids`` of in-vocabulary words, plus the shard assignment for each middle-word ID."""

    hashes: np.ndarray
    ids: np.ndarray
    first_shard: np.ndarray
    spread: np.ndarray
    shards: int
    rare_words: int

    def trigrams(self, texts: pa.Array) -> RaggedArray:
        """Return the trigrams of each text, padded with two start tokens and one end token."""
        words = tokenize_whitespace(texts).hashes()
        sizes = words.sizes()
        hashes = words.values.view(np.int64)
        word_ids = look_up(
            self.hashes,
            self.ids,
            hashes,
            hashes | SIGN_BIT if self.rare_words else UNKNOWN,
        )
        bounds = bounds_from_sizes(sizes + 3)
        ids = np.full(bounds[-1], START, word_ids.dtype)
        ids[concat_ranges(bounds[:-1] + 2, sizes)] = word_ids
        ids[bounds[1:] - 1] = END
        trigrams = np.column_stack([ids[1:-1], ids[:-2], ids[2:]])
        return RaggedArray(
            trigrams.compress(ids[2:] != START, axis=0), bounds_from_sizes(sizes + 1)
        )

    def homes(self, middle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard of each middle word and the number of shards it is salted across."""
        vocab_ids = np.maximum(middle_ids, UNKNOWN)
        is_oov = middle_ids < 0
        first_shard = self.first_shard[vocab_ids].astype(np.int32)
        first_shard[is_oov] = middle_ids[is_oov] % self.shards
        return first_shard, self.spread[vocab_ids].astype(np.int32)

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        first_shard, num_salts = self.homes(trigrams[:, MIDDLE])
        return (trigrams[:, FIRST] % num_salts + first_shard) % self.shards


class SmoothingParams(NamedTuple):
    """Statistics for in-vocabulary words, plus the bigram and trigram discounts indexed by count.

    ``chance`` is a word's unigram probability; ``total`` and ``backoff`` are its count and backoff weight as a context.
    Many words share the same statistics, so they are dictionary-encoded and ``line`` maps each word ID to its entry.
    """

    line: np.ndarray
    chance: np.ndarray
    total: np.ndarray
    backoff: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model. Each ``counts`` row holds a ``shard``'s ``block`` of n-grams of one ``length``, or ``word`` stats."""

    vocabulary: Broadcast
    smoothing: Broadcast
    shards: int
    counts: DataFrame


class ModelShard:
    """The part of a model that scores the trigrams of one shard."""

    def __init__(self, counts: pa.Table, smoothing: SmoothingParams):
        def load_ngram_counts(length: int) -> tuple[np.ndarray, np.ndarray]:
            return merge_blocks(
                counts["block"].filter(pc.equal(counts["length"], length)).to_pylist(),
                length,
            )

        oov_stats = pa.RecordBatch.from_struct_array(
            counts["word"].combine_chunks().drop_null()
        ).sort_by("id")
        self.listed_lines = smoothing.line
        self.rare_words = oov_stats["id"].to_numpy()
        self.rare_lines = len(smoothing.chance) + np.arange(len(oov_stats))
        self.chance, context_totals, self.backoff = (
            np.append(getattr(smoothing, name), oov_stats[name])
            for name in WORD_STAT_COLUMNS
        )
        self._index_trigrams(*load_ngram_counts(3), smoothing.trigram_discounts)
        bigrams, bigram_counts = load_ngram_counts(2)
        discounted_counts = (
            bigram_counts - smoothing.bigram_discounts[np.minimum(bigram_counts, 3)]
        )
        self.bigrams = compute_ngram_keys(bigrams)
        self.bigram_chances = (
            discounted_counts / context_totals[self._lines(bigrams[:, MIDDLE])]
        ).astype(np.float32)

    def surprisals(self, trigrams: np.ndarray) -> np.ndarray:
        """Return per-trigram terms that sum to the surprisal of a text.

        A shard may lack the unigram probability of an OOV last word, but then it has not seen the bigram either, and
        that probability is just a multiplicative factor. It is therefore always divided out and deferred to the next
        trigram, where the word is in the middle position.
        """
        middle_idx = self._lines(trigrams[:, MIDDLE])
        last_idx = self._lines(trigrams[:, LAST])
        probs = self.backoff[middle_idx] * self.chance[last_idx]
        probs += look_up(
            self.bigrams,
            self.bigram_chances,
            compute_ngram_keys(suffix_bigrams(trigrams)),
            0,
        )
        probs *= look_up(
            self.contexts,
            self.context_backoffs,
            compute_ngram_keys(context_bigrams(trigrams)),
            1,
        )
        probs += look_up(
            self.trigrams, self.trigram_chances, compute_ngram_keys(trigrams), 0
        )
        is_last_oov = trigrams[:, LAST] < 0
        is_middle_oov = trigrams[:, MIDDLE] < 0
        probs[is_last_oov] /= self.chance[last_idx[is_last_oov]]
        probs[is_middle_oov] *= self.chance[middle_idx[is_middle_oov]]
        return -np.log(probs)

    def _index_trigrams(
        self, trigrams: np.ndarray, counts: np.ndarray, discount_by_count: np.ndarray
    ) -> None:
        self.trigrams, contexts = compute_ngram_keys(trigrams), np.sort(
            compute_ngram_keys(context_bigrams(trigrams))
        )
        self.contexts = contexts[find_run_starts(contexts)]
        context_idx = np.searchsorted(
            self.contexts, compute_ngram_keys(context_bigrams(trigrams))
        )
        discount = discount_by_count[np.minimum(counts, 3)]
        context_totals = np.bincount(context_idx, counts)
        self.context_backoffs = (
            np.bincount(context_idx, discount) / context_totals
        ).astype(np.float32)
        self.trigram_chances = (
            (counts - discount) / context_totals[context_idx]
        ).astype(np.float32)

    def _lines(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's index into the statistics arrays. Words missing from the shard map to the unknown token."""
        indices = self.listed_lines[np.maximum(word_ids, UNKNOWN)].astype(np.int64)
        is_oov = word_ids < 0
        indices[is_oov] = look_up(
            self.rare_words, self.rare_lines, word_ids[is_oov], indices[is_oov]
        )
        return indices


def discounts(count_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    count_of_counts = list(count_of_counts)
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            count
            - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def fit_trigram_model(
    train_df: DataFrame,
    vocab_size: int = MAX_VOCABULARY_SIZE,
    shard_words: int = 1_000_000,
) -> TrigramModel:
    """Fit a trigram model on the ``text`` column of ``train_df``, with one shard per ``shard_words`` words.

    Text is tokenized on whitespace. Case and punctuation are preserved because they help distinguish prose from
    low-quality text. At most ``vocab_size`` words are broadcast.
    """
    if not 0 <= vocab_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"Up to {MAX_VOCABULARY_SIZE} words can be listed, not {vocab_size}"
        )
    spark = train_df.sparkSession
    with scratch(spark) as persist, with_default_conf(
        spark, EAGER_SHUFFLE_CLEANUP_CONF
    ):
        texts_df = train_df.select(text_or_empty())
        vocabulary = _build_vocabulary(texts_df, vocab_size, shard_words)
        vocabulary_bc = spark.sparkContext.broadcast(tuple(vocabulary))
        num_shards = vocabulary.shards

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_vocab = Vocabulary(*vocabulary_bc.value)
            for _, trigrams in _rebatch_by_words(batches, local_vocab.trigrams):
                ngrams, counts = sum_by_ngram(trigrams.values)
                yield partition_by_shard(ngrams, counts, local_vocab.shard_of(ngrams))

        def count_continuations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trigrams, _ in _unpack_blocks(batches):
                ngrams, counts = sum_by_ngram(suffix_bigrams(trigrams))
                yield partition_by_shard(
                    ngrams,
                    counts,
                    mix64(compute_ngram_keys(ngrams).view(np.uint64)).view(np.int64)
                    % num_shards,
                )

        def replicate_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_vocab = Vocabulary(*vocabulary_bc.value)
            for ngrams, counts in _unpack_blocks(batches):
                first_shard, num_salts = local_vocab.homes(ngrams[:, MIDDLE])
                for start, end in pairwise(
                    [*find_run_starts(np.cumsum(num_salts) // BATCH_WORDS), len(ngrams)]
                ):
                    indices = np.repeat(np.arange(start, end), num_salts[start:end])
                    yield partition_by_shard(
                        ngrams[indices],
                        counts[indices],
                        concat_ranges(first_shard[start:end], num_salts[start:end])
                        % num_shards,
                    )

        trigrams_df = persist(
            _sum_counts_by_shard(
                map_text_batches(texts_df, count_trigrams, BLOCK_SCHEMA), 3
            )
        )
        bigrams_df = stage(
            _sum_counts_by_shard(
                trigrams_df.mapInArrow(count_continuations, BLOCK_SCHEMA), 2
            )
        )
        bigram_discounts = _estimate_discounts(bigrams_df)
        trigram_discounts = _estimate_discounts(trigrams_df)
        word_stats_df, unknown_prob = _compute_word_stats(
            bigrams_df, bigram_discounts, len(vocabulary.ids) + vocabulary.rare_words
        )
        smoothing = SmoothingParams(
            *_collect_vocabulary_stats(
                word_stats_df, unknown_prob, len(vocabulary.spread)
            ),
            bigram_discounts,
            trigram_discounts,
        )
        replicated_bigrams_df = persist(
            bigrams_df.mapInArrow(replicate_bigrams, BLOCK_SCHEMA)
        )
        ngram_dfs = [
            blocks_df.select("shard", "block", lit(length).alias("length"))
            for length, blocks_df in ((3, trigrams_df), (2, replicated_bigrams_df))
        ]
        counts_df = union_all(
            [
                *ngram_dfs,
                persist(_get_oov_stats_by_shard(replicated_bigrams_df, word_stats_df)),
            ]
        )
    return TrigramModel(
        vocabulary_bc,
        spark.sparkContext.broadcast(tuple(smoothing)),
        num_shards,
        counts_df,
    )


def compute_perplexities(
    docs_df: DataFrame, model: TrigramModel, waves: int = 4, task_words: int = 8_000_000
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` (including the end token) for each document.

    Every trigram is shuffled to its shard. Documents are scored in ``waves`` sequential passes, and each pass's files
    are released afterwards, so only one pass's shuffle data is on disk at a time. A shard that receives more than
    ``task_words`` trigrams in a pass is replicated across several tasks.
    """
    spark, results = docs_df.sparkSession, []
    texts_df = docs_df.select(
        col("doc_id").cast("long"), language_or_default(), text_or_empty()
    )
    for wave in range(waves):
        with scratch(spark) as persist, with_default_conf(
            spark, EAGER_SHUFFLE_CLEANUP_CONF
        ):
            wave_df = texts_df.where(pmod(xxhash64("doc_id"), lit(waves)) == wave)
            results.append(persist(_score_texts(wave_df, model, task_words)))
    return union_all(results)


def _score_texts(
    texts_df: DataFrame, model: TrigramModel, task_words: int
) -> DataFrame:
    vocabulary_bc = model.vocabulary
    smoothing_bc = model.smoothing

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard blocks of trigrams tagged by document index. A batch's first row has the document metadata."""
        local_vocab = Vocabulary(*vocabulary_bc.value)
        for batch_index, (rows, trigrams) in enumerate(
            _rebatch_by_words(batches, local_vocab.trigrams)
        ):
            order = np.argsort(compute_ngram_keys(trigrams.values))
            ngrams = trigrams.values.take(order, axis=0)
            blocks = partition_by_shard(
                ngrams, trigrams.owners()[order], local_vocab.shard_of(ngrams)
            )
            doc_metadata = rows.append_column(
                "n_words", pa.array(trigrams.sizes() - 1)
            ).to_struct_array()
            documents = pa.ListArray.from_arrays(
                [0] + [len(doc_metadata)] * len(blocks), doc_metadata
            )
            batch_ids = np.full(
                len(blocks), batch_index << 32 | TaskContext.get().partitionId()
            )
            yield blocks.append_column("batch", pa.array(batch_ids)).append_column(
                "documents", documents
            )

    def score_requests(
        counts: pa.Table, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = ModelShard(counts, SmoothingParams(*smoothing_bc.value))
        for batch in requests:
            partial_sums = []
            for ngrams, doc_indices in _unpack_blocks([batch]):
                quantized_sums = np.bincount(
                    doc_indices, np.rint(shard.surprisals(ngrams) / NATS_PER_STEP)
                )
                partial_sums.append(
                    pack_block(
                        np.argwhere(quantized_sums), quantized_sums[quantized_sums != 0]
                    )
                )
            yield pa.record_batch(
                {"batch": batch["batch"], "block": pa.array(partial_sums, pa.binary())}
            )

    def aggregate_scores(
        doc_metadata: pa.Table, partial_scores: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.RecordBatch.from_struct_array(doc_metadata["documents"][0].values)
        doc_indices, quantized_sums = merge_blocks(_iter_blocks(partial_scores), 1)
        nats = (
            np.bincount(doc_indices.ravel(), quantized_sums, len(rows)) * NATS_PER_STEP
        )
        yield rows.append_column(
            "perplexity", pa.array(np.exp(nats / (rows["n_words"].to_numpy() + 1)))
        )

    doc_schema = "doc_id long, lang string, n_words long"
    requests_df = stage(
        map_text_batches(
            texts_df,
            build_requests,
            f"{BLOCK_SCHEMA}, batch long, documents array<struct<{doc_schema}>>",
        )
    )
    salt_counts = measure(
        requests_df.groupBy("shard").agg(
            ceil(F.sum("entries") / task_words).alias("lanes")
        )
    )
    # Add an empty row per requested shard so that shards without counts still score their requests.
    counts_df = union_all([model.counts, salt_counts.frame.select("shard")])
    replicated_df = lookup(counts_df, salt_counts, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_df = lookup(requests_df, salt_counts, "shard").withColumn(
        "lane", pmod(xxhash64("batch"), "lanes")
    )
    join_key = (col("lane") * model.shards + col("shard")).alias("place")
    build_df = replicated_df.select(join_key, "length", "block", "word")
    probe_df = salted_df.select(join_key, "batch", "block")
    partial_scores_df = join_shards(
        build_df, probe_df, "place", score_requests, "batch long, block binary"
    )
    doc_metadata_df = requests_df.where(size("documents") > 0).select(
        "batch", "documents"
    )
    return join_shards(
        doc_metadata_df,
        partial_scores_df,
        "batch",
        aggregate_scores,
        f"{doc_schema}, perplexity double",
    )


def _rebatch_by_words(
    batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Array], RaggedArray]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield the non-text columns and the ``encode`` output for the texts, in batches of about :data:`BATCH_WORDS` words."""
    row_buffer, encoded_buffer, num_words = [], [], 0

    def flush() -> tuple[pa.RecordBatch, RaggedArray]:
        sizes = np.concatenate([chunk.sizes() for chunk in encoded_buffer])
        combined = pa.concat_batches(row_buffer), RaggedArray(
            np.concatenate([chunk.values for chunk in encoded_buffer]),
            bounds_from_sizes(sizes),
        )
        row_buffer.clear()
        encoded_buffer.clear()
        return combined

    for batch in split_text_batches(batches):
        row_buffer.append(batch.drop_columns("text"))
        encoded_buffer.append(encode(batch["text"]))
        num_words += len(encoded_buffer[-1].values) + len(batch)
        if num_words >= BATCH_WORDS:
            num_words = 0
            yield flush()
    if encoded_buffer:
        yield flush()


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (block.as_py() for batch in batches for block in batch["block"])


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(unpack, _iter_blocks(batches))


def _build_vocabulary(
    texts_df: DataFrame, max_size: int, shard_words: int
) -> Vocabulary:
    """Assign IDs to the most frequent words by rank. Words tied in frequency are all included or all excluded."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _rebatch_by_words(
            batches, lambda texts: tokenize_whitespace(texts).hashes()
        ):
            hashes, counts = np.unique(words.values.view(np.int64), return_counts=True)
            yield pa.record_batch({"word": hashes, "seen": counts})

    with scratch(texts_df.sparkSession):
        partial_counts_df = map_text_batches(
            texts_df, count_words, "word long, seen long"
        )
        counts_df = stage(
            partial_counts_df.groupBy("word").agg(F.sum("seen").alias("seen"))
        )
        # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct frequencies.
        count_of_counts = (
            counts_df.groupBy("seen")
            .count()
            .toArrow()
            .sort_by([("seen", "descending")])
        )
        frequencies, type_counts = (
            column.to_numpy() for column in count_of_counts.columns
        )
        max_oov_count = int(
            frequencies[np.cumsum(type_counts) > max_size].max(initial=0)
        )
        sort_keys = [("seen", "descending"), ("word", "ascending")]
        top_words = (
            counts_df.where(col("seen") > max_oov_count).toArrow().sort_by(sort_keys)
        )
    hashes, counts = (column.to_numpy() for column in top_words.columns)
    num_words = int(frequencies @ type_counts)
    num_docs = texts_df.count()
    num_shards = max(1, math.ceil((num_words + num_docs) / shard_words))
    # All OOV words share the unknown token's entry, so size it for the most frequent of them.
    middle_word_counts = np.concatenate([[max_oov_count, num_docs, 0], counts])
    num_salts = np.minimum(2 * middle_word_counts // shard_words + 1, num_shards)
    order = np.argsort(hashes)
    first_shard = bounds_from_sizes(num_salts)[:-1] % num_shards
    shard_assignments = (
        column.astype(np.min_scalar_type(num_shards))
        for column in (first_shard, num_salts)
    )
    ids = (order + FIRST_WORD).astype(np.int32)
    return Vocabulary(
        hashes[order],
        ids,
        *shard_assignments,
        num_shards,
        int(type_counts.sum()) - len(hashes),
    )


def _sum_counts_by_shard(blocks_df: DataFrame, length: int) -> DataFrame:
    """Sum counts into one block per shard. ``rare`` holds the numbers of n-grams seen one to four times."""

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngrams, counts = merge_blocks(_iter_blocks(batches), length)
        count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
        yield pa.record_batch(
            {
                "shard": [key[0].as_py()],
                "block": [pack_block(ngrams, counts)],
                "rare": [count_of_counts],
            }
        )

    grouped = blocks_df.repartition(
        get_parallelism(blocks_df.sparkSession), "shard"
    ).groupBy("shard")
    return grouped.applyInArrow(
        merge_shard, "shard long, block binary, rare array<long>"
    )


def _estimate_discounts(shard_counts_df: DataFrame) -> np.ndarray:
    return discounts(
        shard_counts_df.agg(*[F.sum(col("rare")[i]) for i in range(4)]).first()
    )


def _compute_word_stats(
    bigrams_df: DataFrame, bigram_discounts: np.ndarray, num_types: int
) -> tuple[DataFrame, float]:
    """Return the ``id`` and :data:`WORD_STAT_COLUMNS` of every word, and the probability of an unseen word."""
    column_names = ["id", "preceded", "total", "once", "twice", "more"]

    def count_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, counts in _unpack_blocks(batches):
            ids = np.unique(ngrams)
            context_idx, word_idx = np.searchsorted(ids, ngrams.T)
            sums = [np.bincount(word_idx, minlength=len(ids))]
            sums += [
                np.bincount(context_idx, weight, len(ids))
                for weight in (counts, counts == 1, counts == 2, counts > 2)
            ]
            yield pa.record_batch(
                [column.astype(np.int64) for column in (ids, *sums)], names=column_names
            )

    partial_counts_df = bigrams_df.mapInArrow(
        count_by_word, ", ".join(f"{name} long" for name in column_names)
    )
    word_counts_df = stage(
        partial_counts_df.groupBy("id").agg(
            *[F.sum(name).alias(name) for name in column_names[1:]]
        )
    )
    continuation_count = col("preceded")
    context_total = col("total")
    count_of_counts_exprs = [
        count_if(continuation_count == count) for count in range(1, 5)
    ]
    num_bigrams, num_three_plus, *count_of_counts = word_counts_df.agg(
        F.sum(continuation_count),
        count_if(continuation_count > 2),
        *count_of_counts_exprs,
    ).first()
    unigram_discounts = discounts(count_of_counts)
    unknown_prob = float(
        unigram_discounts[1:] @ [*count_of_counts[:2], num_three_plus] / num_bigrams
        if num_bigrams
        else 1
    ) / (num_types + 2)
    discounted_count = continuation_count - get(
        lit(unigram_discounts.tolist()), least(continuation_count, lit(3)).cast("int")
    )
    discount_mass = sum(
        col(name) * float(discount)
        for name, discount in zip(column_names[3:], bigram_discounts[1:])
    )
    backoff = when(context_total > 0, discount_mass / context_total).otherwise(1.0)
    return (
        word_counts_df.select(
            "id",
            discounted_count / (num_bigrams or 1) + unknown_prob,
            context_total.cast("double"),
            backoff,
        ).toDF("id", *WORD_STAT_COLUMNS),
        unknown_prob,
    )


def _collect_vocabulary_stats(
    word_stats_df: DataFrame, unknown_prob: float, num_ids: int
) -> tuple[np.ndarray, ...]:
    """Collect dictionary-encoded stats: an index per vocabulary ID, then one array for each of :data:`WORD_STAT_COLUMNS`."""
    ids, *columns = (
        column.to_numpy()
        for column in word_stats_df.where(col("id") >= 0).toArrow().columns
    )
    stats = np.tile([unknown_prob, 0, 1], (num_ids, 1))
    stats[ids] = np.column_stack(columns)
    packed_rows = pa.Array.from_buffers(
        pa.binary(stats[0].nbytes), num_ids, [None, pa.py_buffer(stats)]
    )
    encoded = packed_rows.dictionary_encode()
    distinct_stats = np.frombuffer(b"".join(encoded.dictionary.to_pylist())).reshape(
        -1, len(WORD_STAT_COLUMNS)
    )
    return (
        encoded.indices.to_numpy().astype(np.min_scalar_type(len(distinct_stats))),
        *distinct_stats.T,
    )


def _get_oov_stats_by_shard(
    bigrams_df: DataFrame, word_stats_df: DataFrame
) -> DataFrame:
    """For each ``shard``, return the statistics of every OOV ``word`` in its bigrams."""

    def extract_oov_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, (ngrams, _) in zip(
                batch["shard"].to_pylist(), _unpack_blocks([batch])
            ):
                ids = np.unique(ngrams[ngrams < 0]).astype(np.int64)
                yield pa.record_batch({"shard": np.full(len(ids), shard), "id": ids})

    oov_ids_df = bigrams_df.mapInArrow(
        extract_oov_ids, "shard long, id long"
    ).distinct()
    oov_stats_df = word_stats_df.where(col("id") < 0).hint("merge")
    return oov_ids_df.join(oov_stats_df, "id").select(
        "shard", struct("id", *WORD_STAT_COLUMNS).alias("word")
    )
