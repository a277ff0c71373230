import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import create_documents_df, create_df, prose, collect_sorted
from tilth.llm.piece_lattice import Vocabulary, find_best_path_states
from tilth.llm.queries import document_tokens
from tilth.llm.tables import load
from tilth.llm.tokenising import (
    DEFAULT_MODEL,
    decode,
    encode_and_verify,
    load_vocabulary,
)

FRAGMENTS = [
    " ",
    " " * 17,
    "a",
    "aaaa",
    "=",
    "=" * 9,
    "the",
    "ing",
    "tion",
    "\n",
    "\r",
    "é",
    "山",
    "🧪",
    "▁",
    "<s>",
    "1",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
# Synthetic user-defined pieces that overlap and share prefixes with each other and with the model's own pieces.
SYMBOLS = [
    "<turn>",
    "<turn><turn>",
    "n><",
    "\n",
    "\n\n",
    "▁<x",
    "ngti",
    "aaaaa",
    "e===========",
]


@cache
def variant(kind: str) -> tuple[Vocabulary, SentencePieceProcessor]:
    """Load the public model unchanged, without byte fallback, with user-defined symbols, or as a unigram model."""
    proto = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )
    if kind == "no bytes":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    if kind == "symbols":
        for symbol in SYMBOLS:
            proto.pieces.add(piece=symbol, type=proto.SentencePiece.USER_DEFINED)
    if kind == "unigram":
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -5 - piece_id % 64 / 16
    return Vocabulary(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


def encode_chunked(vocabulary, text, size):
    chunks = list(vocabulary.chunks(vocabulary.normalise(text.encode()), size))
    states = find_best_path_states(
        [np.array(vocabulary.transfer_matrix(chunk)) for chunk in chunks]
    )
    chunk_token_ids = (
        vocabulary.backtrace(chunk, *boundary_states)
        for chunk, boundary_states in zip(chunks, pairwise(states), strict=True)
    )
    return np.concatenate(list(chunk_token_ids)).tolist()


@pytest.mark.parametrize("kind", ["as it is", "no bytes"])
@settings(deadline=None, max_examples=150)
@given(TEXTS, st.integers(1, 30))
def test_chunked_encoding_matches_whole_text_encoding(kind, text, size):
    vocabulary, reference = variant(kind)
    assert encode_chunked(vocabulary, text, size) == reference.encode(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *SYMBOLS, "<tur", "<x"]), max_size=14).map(
        "".join
    ),
    st.integers(1, 30),
)
def test_user_defined_pieces_match_across_chunk_boundaries(text, size):
    vocabulary, reference = variant("symbols")
    assert encode_chunked(vocabulary, text, size) == reference.encode(text)


@settings(deadline=None)
@given(TEXTS, st.integers(3, 30))
def test_unigram_encoding_finds_an_optimal_path(text, size):
    vocabulary, reference = variant("unigram")
    actual_ids = encode_chunked(vocabulary, text, size)
    reference_ids = reference.encode(text)
    assert reference.decode(actual_ids) == reference.decode(reference_ids)
    assert sum(map(reference.get_score, actual_ids)) == sum(
        map(reference.get_score, reference_ids)
    )


def test_long_and_edge_case_documents_round_trip(spark, like_a_cluster):
    long_text = prose(0, 30_000)
    rows = [(1, long_text), (1, long_text), (1, prose(1, 500)), (None, "ab" * 3000)]
    rows += [(2, None), (3, ""), (4, " </s>\0 "), (5, "a▁b")]
    expected = [
        (doc_id, variant("as it is")[1].encode(text or "")) for doc_id, text in rows
    ]
    result = encode_and_verify(
        create_documents_df(spark, rows), load_vocabulary(), chunk_chars=500
    )
    assert collect_sorted(result) == collect_sorted(
        (doc_id, ids, len(ids), doc_id != 5) for doc_id, ids in expected
    )


def test_null_and_empty_inputs(spark):
    vocabulary = load_vocabulary()
    ids_df = create_df(spark, [(None,), ([],), ([1, 272, 2],)], "ids array<int>")
    assert collect_sorted(
        ids_df.select(decode(col("ids"), vocabulary))
    ) == collect_sorted([(None,), ("",), ("the",)])
    assert encode_and_verify(create_documents_df(spark, []), vocabulary).collect() == []


def test_sample_documents_match_sentencepiece(spark, medium_dir):
    docs = load(spark, medium_dir, "documents").collect()
    expected = [
        (doc.doc_id, variant("as it is")[1].encode(doc.text), True) for doc in docs
    ]
    assert collect_sorted(
        document_tokens(spark, medium_dir).drop("n_tokens")
    ) == collect_sorted(expected)
