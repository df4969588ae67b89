"""Secret detection and redaction, using only column expressions and no shuffle.

Three regex rules detect secrets with known formats. Two character-level Markov chains detect the rest: one is
trained on random strings and the other on ordinary identifiers, and a long token is flagged as a secret if it is
far more likely under the first than under the second.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    arrays_overlap,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    decode,
    encode,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    replace,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from aerotally.functions.arrays import bind_once, prefix_scan
from aerotally.llm.corpus import bounded_sample, text_or_empty
from aerotally.operators.lineage import checkpoint


@dataclass(frozen=True)
class SecretRule:
    """A regex rule: in each leftmost non-overlapping match of ``pattern``, ``group`` is a secret if long enough."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


PATTERN_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
LONG_TOKEN_RULE = SecretRule("random", r"[A-Za-z0-9+/_-]{20,}")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# State 0 represents both the start of a token and any character outside the alphabet.
STATE_TO_CLASS = (
    0,
    *(
        class_id
        for class_id, members in enumerate(CHARACTER_CLASSES, 1)
        for _ in members
    ),
)
NUM_STATES = len(STATE_TO_CLASS)
# Smoothing: half of each transition probability is spread uniformly over the character's class, so that an unseen
# bigram does not make words from another language look random.
CLASS_WEIGHT = 0.5

REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition, for random strings versus identifiers.

    A token is random if its log ratios sum to at least ``least_evidence`` and average at least
    ``least_per_character``.
    """

    log_ratios: tuple[float, ...]
    least_evidence: float = 8.0
    least_per_character: float = 0.2

    def log_likelihood_ratio(self, token: Column) -> Column:
        ratio_table = split(
            lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transition_ids(token),
            lit(0.0),
            lambda acc, transition_id: acc + get(ratio_table, transition_id),
        )

    def is_random(self, token: Column) -> Column:
        threshold = greatest(
            lit(self.least_evidence), length(token) * self.least_per_character
        )
        return self.log_likelihood_ratio(token) >= threshold


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from transition counts in ``sample``, grouped by the ``is_secret`` label.

    Null and empty samples are skipped. Only the two count tables are collected to the driver. If either label is
    missing, the model detects nothing.
    """
    valid_samples = samples.where(col("is_secret").isNotNull() & (col("sample") != ""))
    transitions = valid_samples.select(
        "is_secret", explode(_transition_ids(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition_id, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][divmod(transition_id, NUM_STATES)] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * NUM_STATES**2)
    return RandomnessModel(
        tuple(
            map(
                operator.sub,
                _estimate_transition_log_probs(counts[True]),
                _estimate_transition_log_probs(counts[False]),
            )
        )
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 500, max_phrases: int = 10_000
) -> DataFrame:
    """Generate synthetic training samples for :func:`fit_randomness_model` from an unlabelled corpus.

    Samples up to ``max_phrases`` phrases from up to ``max_documents`` documents. Each phrase yields an identifier
    in a common naming style and a digest in a common key encoding.
    """
    texts = bounded_sample(
        docs.select("doc_id", text_or_empty()), "doc_id", max_documents
    )
    trigrams = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]{1,19}(?: [A-Za-z]{1,19}){2}\b"), 0
    )
    all_phrases = checkpoint(texts.select(explode(trigrams).alias("phrase")).distinct())
    phrases = bounded_sample(all_phrases, "phrase", max_phrases)

    def join_words(phrase: Column, separator: str) -> Column:
        return replace(phrase, lit(" "), lit(separator))

    def choose_by_hash(*styles: Column) -> Column:
        return get(array(*styles), pmod(F.hash("phrase"), lit(len(styles))))

    lowercase = lower("phrase")
    pascal_case = join_words(initcap("phrase"), "")
    checksum = crc32("phrase").cast("string")
    identifier = choose_by_hash(
        *(join_words(lowercase, separator) for separator in ("", "_", "-", "/")),
        join_words(upper("phrase"), "_"),
        join_words(initcap("phrase"), "_"),
        pascal_case,
        overlay(pascal_case, substring(lowercase, 1, 1), 1),
        concat_ws("-", join_words(lowercase, "-"), checksum),
        concat(pascal_case, substring(checksum, -2, 2)),
    )
    digest = sha2("phrase", 256)
    base64_digest = rtrim(base64(unhex(digest)), lit("="))
    alphanumeric = translate(base64_digest, "+/", "")
    url_safe = translate(base64_digest, "+/", "-_")
    key = choose_by_hash(
        digest,
        base64_digest,
        url_safe,
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return phrases.select(
        stack(lit(2), identifier, lit(False), key, lit(True)).alias(
            "sample", "is_secret"
        )
    )


def secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return the ``start``, ``end`` and ``kind`` of each secret in a text, sorted by start and then by rule order.

    Offsets are zero-based code points and the end is exclusive. Spans of different kinds may overlap, but a model
    span that duplicates a rule's span is dropped. A span covers only the secret, or with ``whole_matches`` the full
    regex match, so that an assignment starts at its keyword.
    """

    def extract_offsets(spans: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
        )

    def deduplicate_spans(spans: Column) -> Column:
        def is_not_duplicate(span: Column, index: Column) -> Column:
            preceding = array(
                *[get(spans, index - lag) for lag in range(1, len(PATTERN_RULES) + 1)]
            )
            return (span["kind"] != LONG_TOKEN_RULE.kind) | ~arrays_overlap(
                extract_offsets(preceding), extract_offsets(array(span))
            )

        deduplicated = F.filter(spans, is_not_duplicate)
        if whole_matches:
            deduplicated = sort_array(
                transform(
                    deduplicated,
                    lambda span: span.withField("start", span["match_start"]),
                )
            )
        return transform(
            deduplicated, lambda span: span.dropFields("rule", "match_start")
        )

    def find_spans(bound_text: Column) -> Column:
        pattern_spans = [
            _rule_spans(bound_text, rule_index, rule, lambda secret: lit(True))
            for rule_index, rule in enumerate(PATTERN_RULES)
        ]
        return sort_array(
            concat(
                *pattern_spans,
                _rule_spans(
                    bound_text, len(PATTERN_RULES), LONG_TOKEN_RULE, model.is_random
                ),
            )
        )

    return bind_once(bind_once(text, find_spans), deduplicate_spans)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and its :func:`secret_spans` as ``spans``.

    Null and empty texts have no spans. Rows are scanned independently regardless of ``doc_id``, and other columns
    are ignored.
    """
    return docs.select(
        "doc_id",
        explode(array(secret_spans(text_or_empty(), model, whole_matches))).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each run of overlapping secrets with ``marker``, keeping all rows and columns. Null text stays null."""

    def redact_spans(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be sliced by byte offset without scanning from the start.
        def rebuild_text(utf32: Column, max_ends: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                bom = lit("\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be"))
                return decode(
                    concat(bom, substring(utf32, 4 * start + 1, 4 * (end - start))),
                    "UTF-32",
                )

            def build_segment(span: Column, index: Column) -> Column:
                prev_end = coalesce(get(max_ends, index - 1), lit(0))
                return when(
                    span["start"] >= prev_end,
                    concat(slice_text(prev_end, span["start"]), lit(marker)),
                )

            tail = slice_text(array_max(max_ends), (length(utf32) / 4).cast("int"))
            return concat(array_join(transform(spans, build_segment), ""), tail)

        running_max_ends = prefix_scan(spans["end"], greatest)
        redacted = bind_once(
            encode(text_or_empty(), "UTF-32"),
            lambda utf32: bind_once(
                running_max_ends, lambda max_ends: rebuild_text(utf32, max_ends)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(col("text"))

    return docs.withColumn(
        "text",
        explode(array(bind_once(secret_spans(text_or_empty(), model), redact_spans))),
    )


def _rule_spans(
    text: Column,
    rule_index: int,
    rule: SecretRule,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans matched by one rule. End offsets are the prefix sums of the gap and match lengths."""

    def locate_secrets(secret_lengths: Column) -> Column:
        def build_spans(match_lengths: Column) -> Column:
            strides = zip_with(
                split(text, rule.pattern),
                match_lengths,
                lambda gap, match_length: length(gap) + match_length,
            )
            length_pairs = zip_with(
                match_lengths,
                secret_lengths,
                lambda match_length, secret_length: array(match_length, secret_length),
            )
            return zip_with(
                prefix_scan(strides, operator.add),
                length_pairs,
                lambda end, pair: make_span(end, pair[0], pair[1]),
            )

        matches = regexp_extract_all(text, lit(rule.pattern), 0)
        spans = bind_once(transform(matches, lambda match: length(match)), build_spans)
        valid_spans = F.filter(spans, lambda span: span.isNotNull())
        return when(array_max(secret_lengths).isNotNull(), valid_spans).otherwise(
            array()
        )

    def make_span(end: Column, match_length: Column, secret_length: Column) -> Column:
        fields = {
            "start": end - secret_length,
            "rule": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        fields["match_start"] = end - match_length
        return when(
            secret_length.isNotNull(),
            struct(*[value.alias(name) for name, value in fields.items()]),
        )

    def length_if_secret(candidate: Column) -> Column:
        return when(
            (length(candidate) >= rule.least_length) & predicate(candidate),
            length(candidate),
        )

    return bind_once(
        transform(
            regexp_extract_all(text, lit(rule.pattern), rule.group), length_if_secret
        ),
        locate_secrets,
    )


def _transition_ids(token: Column) -> Column:
    """Return, for each character, the id of the transition from the previous state."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, index: coalesce(get(states, index - 1), lit(0)) * NUM_STATES
            + state,
        )

    return bind_once(
        transform(
            split(token, ""), lambda character: position(character, lit(ALPHABET))
        ),
        encode_transitions,
    )


def _estimate_transition_log_probs(counts: Counter[tuple[int, int]]) -> list[float]:
    """Estimate one chain's transition log probabilities by interpolating character-level and class-level estimates."""
    source_totals = Counter()
    class_counts = Counter()
    source_class_totals = Counter()
    for (source, target), count in counts.items():
        source_totals[source] += count
        class_counts[STATE_TO_CLASS[source], STATE_TO_CLASS[target]] += count
        source_class_totals[STATE_TO_CLASS[source]] += count
    class_sizes = Counter(STATE_TO_CLASS)

    def transition_prob(source: int, target: int) -> float:
        source_class = STATE_TO_CLASS[source]
        target_class = STATE_TO_CLASS[target]
        class_prob = (
            (class_counts[source_class, target_class] + 1)
            / (source_class_totals[source_class] + len(class_sizes))
            / class_sizes[target_class]
        )
        char_prob = (counts[source, target] + NUM_STATES * class_prob) / (
            source_totals[source] + NUM_STATES
        )
        return CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * char_prob

    return [
        math.log(transition_prob(source, target))
        for source in range(NUM_STATES)
        for target in range(NUM_STATES)
    ]
