"""All credentials in this module are synthetic test data."""

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from aerotally.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_labelled_samples,
    redact_secrets,
)
from tests.llm.support import make_documents_df, random_text, table
from tests.support import rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "AKIA",
    "EXAMPLE0",
    "0123abcd4567",
]
FRAGMENTS += ["𐍈", "é", "\N{BYTE ORDER MARK}"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_randomness_model(
        generate_labelled_samples(
            make_documents_df(
                spark, [None, *(random_text(rng, 200) for _ in range(60))]
            )
        )
    )


def shaped_spans(text, whole_matches=False):
    spans = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def blanked(text, spans):
    parts, offset = [], 0
    for start, end, _ in spans:
        parts += [text[offset:start], "#"] if start >= offset else []
        offset = max(offset, end)
    return text and "".join(parts) + text[offset:]


def spans_by_row(docs_df, model):
    return [
        [tuple(span) for span in row.spans]
        for row in find_secrets(docs_df, model).orderBy("doc_id").collect()
    ]


def test_regex_rules_and_redaction_match_python_reference(spark, model):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        "é token=abcdef " * 20_000,
        "f" * 500_000,
    ]
    docs_df = make_documents_df(spark, texts)
    detected_spans = spans_by_row(docs_df, model)
    assert [
        [span for span in spans if span[2] != "random"] for spans in detected_spans
    ] == list(map(shaped_spans, texts))
    assert {kind for spans in detected_spans for *_, kind in spans} == {
        *PATTERNS,
        "random",
    }
    redacted_df = redact_secrets(docs_df, model, "#")
    assert redacted_df.columns == docs_df.columns
    assert dict(rows(redacted_df, "doc_id", "text")) == dict(
        enumerate(map(blanked, texts, detected_spans))
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 48))
        )
        for _ in range(200)
    ]
    identifiers = [
        random_text(rng, 5)
        .replace("ñ", "n")
        .title()
        .replace(" ", rng.choice(["", "_"]))
        for _ in range(200)
    ]
    identifiers += [
        "internationalization_settings",
        "getCustomerAccountBalance",
        "MAXIMUM_RETRY_ATTEMPTS",
        "docs/user-guide/getting-started",
    ]
    detected_spans = spans_by_row(
        make_documents_df(spark, [f"é {token}." for token in keys + identifiers]), model
    )
    assert (
        sum(
            spans == [(2, 2 + len(key), "random")]
            for key, spans in zip(keys, detected_spans)
        )
        >= 196
    )
    assert not any(detected_spans[200:])


def test_model_does_not_duplicate_regex_spans(spark, model):
    docs_df = make_documents_df(
        spark, [(None, 'token = "3c094d17c405b9dbbd8819f68cbd3632"')] * 2
    )
    assert spans_by_row(docs_df, model) == [[(9, 41, "assign"), (9, 41, "hex")]] * 2


def test_whole_match_span_starts_at_keyword(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            '𐍈 Token = "3c094d17c405b9dbbd8819f68cbd3632"',
            "secret=short api_key:abcdef",
            None,
        ],
    )
    assert [
        list(map(tuple, row.spans))
        for row in find_secrets(docs_df, model, True).orderBy("doc_id").collect()
    ] == [
        [(2, 43, "assign"), (11, 43, "hex")],
        [(13, 27, "assign")],
        [],
    ]


def test_model_fits_user_provided_labels(spark):
    samples = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("", False),
        ("ab", None),
    ] * 50
    fitted_model = fit_randomness_model(
        table(spark, samples, "sample string, is_secret boolean")
    )
    secret_score, non_secret_score = (
        spark.range(1)
        .select(
            *[fitted_model.log_likelihood_ratio(lit(text)) for text in ("abab", "cdcd")]
        )
        .first()
    )
    assert secret_score == pytest.approx(-non_secret_score) and secret_score > 0


def test_model_fitted_on_empty_corpus_detects_nothing(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = fit_randomness_model(generate_labelled_samples(empty_df))
    assert spans_by_row(empty_df, empty_model) == []
    assert spans_by_row(
        make_documents_df(spark, ["x9Qz7LmP2vRt8KwY4nBc"]), empty_model
    ) == [[]]


def test_query_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    find_secrets(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), model
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
