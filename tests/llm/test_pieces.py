import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm import pieces
from aerotally.llm.pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from aerotally.llm.words import ragged_from_arrow
from tests.llm.support import make_documents_df, random_text, table
from tests.support import sort_records, rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "\r",
    "\0",
    "𐍈",
    "梦",
    "é",
    "�",
    "<s>",
    "<0x41>",
    "a",
    "th",
    "e",
    "in",
    "-",
    "=",
    "0",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=50).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == library.encode(
        texts
    )


def test_encode_matches_sentencepiece_when_backtracking(library, encoder, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 50_000)
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 1000)
    rng = random.Random(1)
    vocab_pieces = list(encoder.ids)
    texts = ["".join(rng.choices(vocab_pieces, k=6)) for _ in range(3000)] + [
        char * length for char in " -a" for length in range(70)
    ]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == library.encode(
            texts
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(library, decoder, id_sequences):
    decoded = decoder.decode(
        ragged_from_arrow(pa.array(id_sequences, pa.list_(pa.int32())))
    )
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_sequences]


def test_documents_round_trip(spark, library, model):
    long_text = random_text(random.Random(2), 400_000)
    texts = [
        (1, None),
        (2, ""),
        (3, " a  b "),
        (3, " a  b "),
        (None, "𐍈"),
        (4, long_text),
        (5, "ab" * 100_000),
    ]
    expected = sort_records(
        [(doc_id, library.encode(text or ""), text or "") for doc_id, text in texts]
    )
    assert (
        rows(encode_documents(make_documents_df(spark, texts), model, decode=True))
        == expected
    )
    assert (
        rows(
            decode_documents(
                encode_documents(make_documents_df(spark, texts), model), model
            )
        )
        == expected
    )
    assert rows(encode_documents(make_documents_df(spark, []), model)) == []


def test_decode_skips_null_ids_and_rejects_out_of_vocabulary_ids(spark, model, decoder):
    encoded_df = table(
        spark, [(1, None), (2, [None, 264, None, 287])], "doc_id long, ids array<int>"
    )
    assert rows(decode_documents(encoded_df, model), "text") == [("",), ("a b",)]
    with pytest.raises(ValueError, match="vocabulary"):
        decoder.decode(ragged_from_arrow(pa.array([[32_000]])))


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="BPE"):
        SentencePieceModel.load(tmp_path / "defaults.model")
