"""Byte-level BPE of whole texts by tree reduction, and back.

Encoding is a reduction over a binary tree: a long text is halved until a part is
short, parts are encoded alone, and neighbours are joined. Only tokens near the
seam can differ from those of the whole text. The join therefore encodes a window
around the seam anew and widens it, on each side, until it ends between a visible
character and a following space or line break. The split pattern never matches
across such a place and never looks back, so all tokens outside the window are
final and the result equals encoding the text in one piece. Decoding concatenates
the bytes of the parts up the same tree.

Token ids travel as packed little-endian unsigned 32-bit integers: four bytes a
token, the layout in which training shards are usually stored.

Defined results: NULL and empty texts have no tokens and decode to no bytes;
special-token strings inside a text are ordinary text; texts are never cut.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
LEAF_TOKENS = 8192
FIRST_WINDOW = 64
FINAL_CUT = re.compile(r"(?<=[^\s])(?=[ \n])")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _cut_before(text: str, seam: int) -> int:
    """The nearest final cut before the seam, looking through a growing window; 0 if there is none."""
    width = FIRST_WINDOW
    while width < seam:
        cuts = [m.start() for m in FINAL_CUT.finditer(text, seam - width, seam) if m.start() > seam - width]
        if cuts:
            return cuts[-1]
        width *= 2
    cuts = [m.start() for m in FINAL_CUT.finditer(text, 0, seam)]
    return cuts[-1] if cuts else 0


def _cut_after(text: str, seam: int) -> int:
    """The nearest final cut after the seam; the text's end if there is none."""
    found = FINAL_CUT.search(text, seam + 1)
    return found.start() if found else len(text)


class TreeTokenizer:
    """Encodes and decodes whole texts by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        self._leaf = leaf_chars
        self._bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _tokens_in(self, ids: list[int], n_bytes: int, step: int) -> int:
        """How many tokens from one end of ``ids`` make up ``n_bytes``."""
        count = 0
        while n_bytes > 0:
            n_bytes -= len(self._bpe.decode_single_token_bytes(ids[count if step > 0 else -1 - count]))
            count += 1
        return count

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        start, end = _cut_before(text, seam), _cut_after(text, seam)
        stale_left = self._tokens_in(left, len(text[start:seam].encode()), -1)
        stale_right = self._tokens_in(right, len(text[seam:end].encode()), 1)
        window = self._bpe.encode_ordinary(text[start:end])
        return left[: len(left) - stale_left] + window + right[stale_right:]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._bpe.encode_ordinary(text)
        seam = len(text) // 2
        return self._join(text, seam, self.encode(text[:seam]), self.encode(text[seam:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self._bpe.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.cache
def _shipped_tokenizer(file_name: str) -> TreeTokenizer:
    return TreeTokenizer(read_ranks(SparkFiles.get(file_name)))


class SparkTokenizer:
    """The tokenizer as column expressions.

    The rank file is read on the driver's machine and sent to every executor once
    with ``SparkContext.addFile``, so executors need no folder in common.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        spark.sparkContext.addFile(path)
        self._file = os.path.basename(path)

    def encode(self, text: Column) -> Column:
        """Text to packed token ids (binary)."""
        name = self._file

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            tokenizer = _shipped_tokenizer(name)
            return pa.array([np.array(tokenizer.encode(x.as_py() or ""), "<u4").tobytes() for x in texts], pa.binary())

        return encoded(text)

    def round_trip(self, text: Column) -> Column:
        """Text to a struct of its packed token ``ids`` and the bytes that they decode to, ``decoded``."""
        name = self._file
        kind = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])

        @F.arrow_udf("struct<ids:binary,decoded:binary>")
        def encoded_and_decoded(texts: pa.Array) -> pa.Array:
            tokenizer = _shipped_tokenizer(name)
            ids = (tokenizer.encode(x.as_py() or "") for x in texts)
            return pa.array([{"ids": np.array(x, "<u4").tobytes(), "decoded": tokenizer.decode(x)} for x in ids], kind)

        return encoded_and_decoded(text)

    def decode(self, packed: Column) -> Column:
        """Packed token ids to the text's bytes (binary)."""
        name = self._file

        @F.arrow_udf("binary")
        def decoded(ids: pa.Array) -> pa.Array:
            tokenizer = _shipped_tokenizer(name)
            return pa.array([tokenizer.decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in ids], pa.binary())

        return decoded(packed)


def token_count(packed: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(packed) / 4).cast("long")
