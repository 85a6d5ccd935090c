"""Byte-level BPE encoding and decoding with reuse of shared chunks.

Every text is cut into chunks where a rolling hash of the last characters
meets a condition, so a passage that several documents share is cut alike in
all of them, wherever it stands.  A task encodes each distinct chunk once and
reuses its tokens.  A chunk on its own can be split differently from the same
characters within a text, but only near its ends: the tokenizer always splits
before white space that follows another character.  So only the part of a
chunk between its first and last such place is reused, and what lies between
the reused parts of neighbouring chunks is encoded again, over as many chunks
as it takes to reach a place where both sides agree.  The tokens are therefore
exactly those of the whole text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows, per_worker

#: How a byte-level BPE with the standard expression divides a text before merging; runs that end only one way never backtrack.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs of white space too long for that expression, which looks back through them character by character.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
AVERAGE_CHUNK = 1024
#: Characters of text whose tokens a Python worker keeps for reuse.
KEPT_CHARS = 16_000_000
#: Tokens decoded at a time, which bounds the memory that a very long text takes.
DECODED_AT_ONCE = 1 << 16


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """The encoding that a ``tokenizer.json`` file of byte-level BPE describes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, pre = spec["model"], spec["pre_tokenizer"]
        if (model["type"], pre["type"], pre["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("only plain byte-level BPE without a prefix space is supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(c.isspace() for token in special for c in token):
            raise ValueError("added tokens with white space are not supported")
        byte = _byte_of_symbol()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)
        by_id = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        entries = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)
        self._lengths = np.array([len(t) for t in entries])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._known: dict[str, np.ndarray] = {}
        self._kept = 0

    def encode_plain(self, text: str) -> np.ndarray:
        """Tokens of a text, encoded in one go.

        A long run of white space is one piece, but for the character before a
        word, which belongs to what follows.
        """
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            start, end = run.span()
            if end < len(text) and not text.startswith(tuple(self._special), end):
                end -= 1
            parts.append(self._encoding.encode_to_numpy(text[done:start], allowed_special=self._special))
            parts.append(np.array(self._encoding._encode_single_piece(text[start:end]), np.uint32))
            done = end
        last = self._encoding.encode_to_numpy(text[done:], allowed_special=self._special)
        return np.concatenate([*parts, last]) if parts else last

    def _chunk(self, text: str) -> np.ndarray:
        tokens = self._known.get(text)
        if tokens is None:
            tokens = self.encode_plain(text)
            if self._kept > KEPT_CHARS:
                self._known.clear()
                self._kept = 0
            self._known[text] = tokens
            self._kept += len(text)
        return tokens

    def encode(self, text: str, average: int = AVERAGE_CHUNK) -> np.ndarray:
        """Tokens of a text, equal to ``encode_plain``, with chunks reused."""
        parts, done = [], 0
        for start, end in reusable_spans(text, average):
            if start > done:
                parts.append(self.encode_plain(text[done:start]))
            parts.append(self._chunk(text[start:end]))
            done = end
        if done < len(text):
            parts.append(self.encode_plain(text[done:]))
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def decode(self, tokens: np.ndarray) -> str:
        """The text of a token sequence; broken characters become U+FFFD."""
        parts = [self._bytes_of(tokens[i:i + DECODED_AT_ONCE]) for i in range(0, len(tokens), DECODED_AT_ONCE)]
        return b"".join(parts).decode("utf-8", "replace")

    def _bytes_of(self, tokens: np.ndarray) -> bytes:
        """The bytes of all tokens, copied from the vocabulary at once."""
        lengths = self._lengths[tokens]
        ends = np.cumsum(lengths)
        return self._bytes[np.repeat(self._starts[tokens] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


def chunk_starts(codes: np.ndarray, average: int) -> np.ndarray:
    """Where chunks begin: after any 16 characters whose hash meets the condition."""
    h, factor = codes.astype(np.uint32), 0x9E3779B1
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] * np.uint32(factor)
        factor = factor * factor % 2**32
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return np.flatnonzero(h[:-1] < np.uint32(2**32 // average)) + 1


def reusable_spans(text: str, average: int = AVERAGE_CHUNK) -> list[tuple[int, int]]:
    """The parts of a text whose tokens depend on nothing outside them.

    They begin and end at places where the tokenizer always splits: before a
    blank or line break that follows a character other than white space.
    """
    if len(text) < average:
        return [(0, len(text))] if text else []
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    cuts = np.concatenate(([0], chunk_starts(codes, average), [len(text)]))
    solid = ((codes > 0x20) & (codes < 0x7F)) | ((codes > 0xA0) & (codes < 0x1680)) | (codes > 0x3000)
    places = np.flatnonzero(((codes[1:] == 0x20) | (codes[1:] == 0x0A)) & solid[:-1]) + 1
    first = np.searchsorted(places, cuts[:-1], "right")
    last = np.searchsorted(places, cuts[1:], "left") - 1
    whole = first < last
    return list(zip(places[first[whole]].tolist(), places[last[whole]].tolist()))


def read_definition(tokenizer_path: str) -> str:
    """The contents of a ``tokenizer.json``, which are sent to the tasks."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every whole text; a null text has no tokens.

    Nothing is shuffled.  Repeated rows are encoded like any others, and an
    empty table gives an empty result.
    """
    shared = per_worker(docs.sparkSession, Tokenizer, read_definition(tokenizer_path))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = shared.value.get()
        tokens = [tokenizer.encode(text or "") for text in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        values = np.concatenate([*tokens, np.empty(0, np.uint32)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "tokens"])

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encode,
                    "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``text``, decoded from ``tokens``, to ``doc_id`` and ``tokens``."""
    shared = per_worker(encoded.sparkSession, Tokenizer, read_definition(tokenizer_path))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = shared.value.get()
        texts = [tokenizer.decode(t.values.to_numpy()) if t.is_valid else None for t in batch.column(1)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])

    return map_rows(encoded.select("doc_id", "tokens"), decode, "doc_id long, tokens array<int>, text string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and SHA-256 digests of the tokens and the decoded text, per document."""
    decoded = decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path)
    listed = F.to_json("tokens")  # [1,2,3], much faster than a text for each number
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.substring(listed, F.lit(2), F.length(listed) - 2), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
