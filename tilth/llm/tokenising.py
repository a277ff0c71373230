"""SentencePiece encoding and decoding, with long documents parallelised across the cluster by a max-plus scan.

Long documents are split into chunks at arbitrary boundaries. Each chunk yields a small transfer matrix, a document's
matrices are combined to find the states at its chunk boundaries, and each chunk is then backtraced independently.
The token ids match those from encoding the whole text at once. Single-chunk documents are not shuffled.
"""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    sequence,
    sort_array,
    struct,
)

from tilth.llm.piece_lattice import Chunk, Vocabulary, find_best_path_states
from tilth.llm.tasks import map_rows, map_values
from tilth.llm.texts import DOC_KEY, DOC_KEY_SCHEMA, matches_hash, select_keyed_texts
from tilth.operators.joins import lookup_join
from tilth.sources.scratch import checkpoint

CHUNK_CHARS = 1 << 14
DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_KEY_SCHEMA = f"{DOC_KEY_SCHEMA}, number int"
_CHUNK_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, before string, body string, after string"
_VERIFIED_SCHEMA = (
    "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model on the driver. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a SentencePiece model's path, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
        )
    return Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenise each input row, returning ``doc_id``, ``text_hash`` and ``token_ids`` without BOS or EOS tokens.

    Null or empty text yields no tokens, and control token names in the input are treated as plain text. Ids may be
    null or non-unique, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    ``chunk_chars`` does not affect results, except for how a unigram model breaks ties between segmentations.
    """
    short_texts, long_texts = _split_by_length(docs, chunk_chars)
    encoded_short = map_rows(
        short_texts,
        partial(_encode_whole, vocabulary=vocabulary),
        f"{DOC_KEY_SCHEMA}, token_ids array<int>",
    )
    return encoded_short.unionByName(
        _encode_in_chunks(long_texts, vocabulary, chunk_chars)
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to text, preserving nulls. Out-of-vocabulary ids raise an error."""

    def decode_rows(rows: Iterator[np.ndarray | None]) -> Iterator[str | None]:
        return (None if ids is None else vocabulary.decode(ids) for ids in rows)

    return map_values(token_ids, decode_rows, "string")


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding reproduces the text).

    The round trip fails if the model's normalisation changes the text, or if it contains U+2581 (decoded as a space).
    """
    short_texts, long_texts = _split_by_length(docs, chunk_chars)
    verify = partial(_verify_round_trip, vocabulary=vocabulary)
    # Encode and decode in a single pass, since each extra pass would need another Python worker per task.
    verified_short = map_rows(
        short_texts,
        lambda rows: verify(_encode_whole(rows, vocabulary)),
        _VERIFIED_SCHEMA,
    )
    return verified_short.unionByName(
        map_rows(
            _encode_in_chunks(long_texts, vocabulary, chunk_chars),
            verify,
            _VERIFIED_SCHEMA,
        )
    )


def _split_by_length(docs: DataFrame, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    texts = select_keyed_texts(docs)
    is_long = length("text") > chunk_chars
    return texts.filter(~is_long), texts.filter(is_long)


def _encode_whole(rows: Iterator[tuple], vocabulary: Vocabulary) -> Iterator[tuple]:
    for *doc_key, text in rows:
        yield *doc_key, vocabulary.encode_closed(vocabulary.normalise(text))


def _verify_round_trip(
    rows: Iterator[tuple], vocabulary: Vocabulary
) -> Iterator[tuple]:
    for doc_id, text_hash, ids in rows:
        yield doc_id, ids, len(ids), matches_hash(
            vocabulary.decode(ids).encode(), text_hash
        )


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    chunks = map_rows(
        texts,
        partial(_split_into_chunks, vocabulary=vocabulary, size=chunk_chars),
        _CHUNK_SCHEMA,
    )
    # This shuffle distributes each document's chunks across the cluster and deduplicates chunks of identical rows.
    chunks = chunks.groupBy(*chunks.columns).agg(count("*").cast("int").alias("copies"))
    schema_with_matrix = f"{_CHUNK_SCHEMA}, copies int, matrix array<array<double>>"
    chunks = checkpoint(
        map_rows(
            chunks,
            partial(_add_transfer_matrices, vocabulary=vocabulary),
            schema_with_matrix,
        )
    )

    matrices = chunks.groupBy(*DOC_KEY).agg(
        _collect_in_chunk_order("matrix").alias("matrices")
    )
    states = map_rows(
        matrices, _scan, f"{_CHUNK_KEY_SCHEMA}, first_state int, last_state int"
    )
    chunks_with_states = lookup_join(
        chunks.drop("matrix"), states, [*DOC_KEY, "number"], "inner"
    )
    chunk_tokens = map_rows(
        chunks_with_states,
        partial(_backtrace_chunks, vocabulary=vocabulary),
        f"{_CHUNK_KEY_SCHEMA}, copies int, ids array<int>",
    )
    doc_tokens = chunk_tokens.groupBy(*DOC_KEY, "copies").agg(
        flatten(_collect_in_chunk_order("ids")).alias("token_ids")
    )
    return doc_tokens.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _collect_in_chunk_order(column_name: str) -> Column:
    """Collect a document's values in chunk order. The result size is bounded by the size of the source row."""
    return sort_array(collect_list(struct("number", column_name)))[column_name]


def _split_into_chunks(
    rows: Iterator[tuple], vocabulary: Vocabulary, size: int
) -> Iterator[tuple]:
    for *doc_key, text in rows:
        for chunk_index, chunk in enumerate(
            vocabulary.chunks(vocabulary.normalise(text), size)
        ):
            yield *doc_key, chunk_index, *chunk


def _add_transfer_matrices(
    rows: Iterator[tuple], vocabulary: Vocabulary
) -> Iterator[tuple]:
    # A long run of one character has the most states, but its chunks are identical, so cache the matrices.
    transfer_matrix = lru_cache(32)(vocabulary.transfer_matrix)
    for *chunk_key, before, body, after, copies in rows:
        yield *chunk_key, before, body, after, copies, transfer_matrix(
            Chunk(before, body, after)
        )


def _scan(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *doc_key, matrices in rows:
        for chunk_index, boundary_states in enumerate(
            pairwise(find_best_path_states([np.array(matrix) for matrix in matrices]))
        ):
            yield *doc_key, chunk_index, *boundary_states


def _backtrace_chunks(rows: Iterator[tuple], vocabulary: Vocabulary) -> Iterator[tuple]:
    for *chunk_key, before, body, after, copies, first_state, last_state in rows:
        yield *chunk_key, copies, vocabulary.backtrace(
            Chunk(before, body, after), first_state, last_state
        )
