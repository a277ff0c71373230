"""SentencePiece segmentation as a best-path search in the max-plus semiring, so text can be split at any position.

The *state* at a chunk boundary is the piece covering the preceding character, plus its overhang past the boundary.
A chunk's *transfer matrix* holds the best path score from each start state to each end state.

For a unigram model, a transition's score is the log probability of its piece. BPE models have no such scores, but a
sequence of pieces is a text's BPE encoding if and only if every adjacent pair is the encoding of its concatenation
(Berglund and van der Merwe, 2023). A transition therefore scores 0 if that holds and negative infinity otherwise,
leaving exactly one path with a finite score. User-defined BPE pieces, or *symbols*, are matched left to right before
any merge, so no other piece can cover the position where a symbol starts.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

STEP_CACHE_SIZE = 1 << 16
# SentencePiece scores an unknown character as the unigram model's minimum score minus this penalty.
UNKNOWN_PENALTY = 10.0

_WORD_START = re.compile("(?<=[^▁])▁")

State = tuple[str, int]


class Chunk(NamedTuple):
    """A slice of normalised text, with enough context on each side to cover any piece that crosses its boundaries."""

    before: str
    body: str
    after: str


class Vocabulary:
    """A BPE or unigram model, serialised as bytes and loaded lazily on executors."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer = proto.trainer_spec
        piece_types = proto.SentencePiece
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("only BPE and unigram models are supported")
        self._is_bpe = trainer.model_type == trainer.BPE
        self._has_bytes = trainer.byte_fallback
        self._symbols = tuple(
            piece.piece
            for piece in proto.pieces
            if piece.type == piece_types.USER_DEFINED
        )
        if (
            any(piece.type == piece_types.UNUSED for piece in proto.pieces)
            or self._symbols
            and not self._is_bpe
        ):
            raise ValueError(
                "unused pieces are not supported, and user-defined ones only in BPE models"
            )
        self._scores = {
            piece.piece: piece.score
            for piece in proto.pieces
            if piece.type == piece_types.NORMAL
        }
        self._scores |= dict.fromkeys(self._symbols, 0.0)
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._reach = max(map(len, self._scores)) + max(
            map(len, self._symbols), default=0
        )
        self._words_are_closed = "▁" in self._scores and not any(
            map(_WORD_START.search, self._scores)
        )
        self._model = model
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = (
            proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._model_without_normaliser = proto.SerializeToString()

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def normalise(self, text: bytes) -> str:
        return self._processor.normalize(text).decode()

    def decode(self, ids: np.ndarray) -> str:
        return self._processor.decode(ids.tolist()) if len(ids) else ""

    def encode_closed(self, normalised: str) -> np.ndarray:
        """Return the token ids of a text with a single state at each end, meaning no piece crosses its boundaries."""
        return np.array(self._bare_processor.encode(normalised), np.int32)

    def chunks(self, normalised: str, size: int) -> Iterator[Chunk]:
        for start in range(0, max(1, len(normalised)), size):
            end = start + size
            before = normalised[max(0, start - self._reach) : start]
            yield Chunk(
                before, normalised[start:end], normalised[end : end + self._reach]
            )

    def transfer_matrix(self, chunk: Chunk) -> list[list[float]]:
        head, _, tail = self._open_ends(chunk.body)
        body, rows = head + tail, []
        end_states = self._states(chunk.before + body, chunk.after)
        for start_state in self._states(chunk.before, body + chunk.after):
            lattice = self._walk(start_state, body, chunk.after)
            rows.append(
                [
                    lattice[len(body) + overhang].get(piece, (-math.inf,))[0]
                    for piece, overhang in end_states
                ]
            )
        return rows

    def backtrace(
        self, chunk: Chunk, start_state_idx: int, end_state_idx: int
    ) -> np.ndarray:
        """Return the ids of the pieces that start in the chunk, along the best path between the given states."""
        head, middle, tail = self._open_ends(chunk.body)
        body = head + tail
        lattice = self._walk(
            self._states(chunk.before, body + chunk.after)[start_state_idx],
            body,
            chunk.after,
        )
        piece, overhang = self._states(chunk.before + body, chunk.after)[end_state_idx]
        pos, reversed_ids = len(body) + overhang, []
        while (prev_piece := lattice[pos][piece][1]) is not None:
            if not self._continues_unknown(prev_piece, piece):
                reversed_ids.append(self._piece_ids(piece))
            pos, piece = pos - len(piece), prev_piece
            if pos == len(head) and middle:
                reversed_ids.append(self._ids(middle))
        return np.frombuffer(b"".join(reversed(reversed_ids)), np.int32)

    def _open_ends(self, body: str) -> tuple[str, str, str]:
        """Split ``body`` into a head, whole middle words and a tail. The middle adds the same score to every path."""
        first_boundary = self._words_are_closed and _WORD_START.search(body)
        if not first_boundary:
            return body, "", ""
        tail_start = len(body[: body.rindex("▁")].rstrip("▁"))
        return (
            body[: first_boundary.start()],
            body[first_boundary.start() : tail_start],
            body[tail_start:],
        )

    def _pieces_starting(self, text: str) -> list[str]:
        return [
            text[0],
            *(
                text[:end]
                for end in range(2, len(text) + 1)
                if text[:end] in self._scores
            ),
        ]

    def _states(self, before: str, after: str) -> list[State]:
        before = before[-self._reach :]
        text = before + after[: self._reach]
        pieces = (
            (piece, start)
            for start in range(len(before))
            for piece in self._pieces_starting(text[start:])
        )
        overhangs = (
            (piece, start + len(piece) - len(before)) for piece, start in pieces
        )
        return [
            (piece, overhang) for piece, overhang in overhangs if overhang >= 0
        ] or [("", 0)]

    def _walk(
        self, start_state: State, body: str, after: str
    ) -> dict[int, dict[str, tuple[float, str | None]]]:
        """Run the Viterbi forward pass and return ``{end position: {piece: (best score, previous piece)}}``."""
        text, lattice = body + after, defaultdict(dict)
        lattice[start_state[1]][start_state[0]] = (0.0, None)
        for pos in range(start_state[1], len(body)):
            for prev_piece, (score, _) in (
                lattice[pos].items() if pos in lattice else ()
            ):
                for piece, transition_score in self._steps(
                    prev_piece, text[pos : pos + self._reach]
                ):
                    end_nodes = lattice[pos + len(piece)]
                    if (
                        piece not in end_nodes
                        or score + transition_score > end_nodes[piece][0]
                    ):
                        end_nodes[piece] = (score + transition_score, prev_piece)
        return lattice

    def _possible_pieces(self, lookahead: str) -> list[str]:
        """Return the longest symbol that prefixes ``lookahead``, or else the pieces that end before the next symbol."""
        pieces = self._pieces_starting(lookahead)
        if not self._symbols:
            return pieces
        symbol_pos = next(
            (
                i
                for i in range(len(pieces[-1]))
                if lookahead.startswith(self._symbols, i)
            ),
            len(lookahead),
        )
        if symbol_pos:
            return [piece for piece in pieces if len(piece) <= symbol_pos]
        return [piece for piece in pieces if piece in self._symbols][-1:]

    def _continues_unknown(self, prev: str, piece: str) -> bool:
        """Check whether ``piece`` extends a run of unknown characters, which shares one id without byte fallback."""
        return (
            not self._has_bytes
            and bool(prev)
            and prev not in self._scores
            and piece not in self._scores
        )

    def _ids(self, text: str) -> bytes:
        return self.encode_closed(text).tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        if piece in self._scores:
            return np.int32(self._bare_processor.piece_to_id(piece)).tobytes()
        return self._ids(piece)

    @cached_property
    def _steps(self) -> Callable[[str, str], list[tuple[str, float]]]:
        """Return a cached function mapping the previous piece and lookahead to valid next pieces and their scores."""

        @lru_cache(STEP_CACHE_SIZE)
        def is_valid_pair(prev_piece: str, piece: str) -> bool:
            if prev_piece in self._symbols or piece in self._symbols:
                prev_piece = ""
            encoding_matches = self._ids(prev_piece + piece) == self._piece_ids(
                prev_piece
            ) + self._piece_ids(piece)
            return encoding_matches or self._continues_unknown(prev_piece, piece)

        @lru_cache(STEP_CACHE_SIZE)
        def get_transitions(prev_piece: str, lookahead: str) -> list[tuple[str, float]]:
            if self._is_bpe:
                return [
                    (piece, 0.0)
                    for piece in self._possible_pieces(lookahead)
                    if is_valid_pair(prev_piece, piece)
                ]
            return [
                (piece, self._scores.get(piece, self._unknown_score))
                for piece in self._pieces_starting(lookahead)
            ]

        return get_transitions

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _bare_processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_without_normaliser)


def find_best_path_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each chunk boundary along the best path through all chunks.

    The max-plus product is associative, so adjacent matrices are combined in a tree reduction. As the recursion
    unwinds, each pair's start and end states determine the state between its two matrices.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right[None]).max(axis=1) for left, right in pairs]
    outer_states = find_best_path_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [start_state, int((left[start_state] + right[:, end_state]).argmax())]
    return states + outer_states[len(pairs) :]
