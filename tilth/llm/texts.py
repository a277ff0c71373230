"""Shared helpers for text encoding, document keys and normalisation."""

import sys
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from xxhash import xxh64_intdigest

# Ids may be null or non-unique, so results are joined back to input rows on both the id and a hash of the text.
DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
SPACE = ord(" ")
SPARK_HASH_SEED = 42


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def doc_key() -> list[Column]:
    return [
        col("doc_id").cast("bigint"),
        xxhash64(to_utf8_bytes("text")).alias("text_hash"),
    ]


def matches_hash(text: bytes, text_hash: int) -> bool:
    """Check whether ``text_hash`` matches the hash that ``doc_key`` computes for ``text``."""
    return xxh64_intdigest(text, SPARK_HASH_SEED) == text_hash % (1 << 64)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` columns and ``text`` as bytes."""
    return docs.select(*doc_key(), to_utf8_bytes("text").alias("text"))


class TextNormaliser:
    """Converts text to lower-case code points, collapsing each run of characters that fail ``keep_char`` to a space."""

    def __init__(self, keep_char: Callable[[str], bool]):
        self._matters = keep_char
        # Lazily populated lookup table. No character normalises to 0, so 0 marks a missing entry.
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: bytes) -> np.ndarray:
        normalised = self._lookup(text)
        return normalised[self._kept(normalised)]

    def positions(self, text: bytes) -> np.ndarray:
        """Return the original character offset of each normalised code point."""
        return np.flatnonzero(self._kept(self._lookup(text)))

    def _lookup(self, text: bytes) -> np.ndarray:
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        normalised = self._table.take(code_points)
        if normalised.all():
            return normalised
        for code_point in np.unique(code_points[normalised == 0]).tolist():
            self._table[code_point] = (
                ord(chr(code_point).lower()[0])
                if self._matters(chr(code_point))
                else SPACE
            )
        return self._table.take(code_points)

    @staticmethod
    def _kept(code_points: np.ndarray) -> np.ndarray:
        """Return a mask selecting non-space characters and the first space after each run of them."""
        mask = code_points != SPACE
        mask[1:] |= mask[:-1].copy()
        return mask
