"""Exact token counts for every prefix of a text under byte-level byte-pair encoding (BPE).

Truncating a token sequence is not the same as encoding the truncated text, and a longer prefix can even have fewer
tokens. However, a token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Of the tokens ending at a given position, only
one can therefore follow the last token of the preceding prefix, so one dynamic programming pass yields every count.

The counts are stored in an array column, so token budget checks and truncation are plain column expressions.
"""

from __future__ import annotations

import json
import re
from array import array
from itertools import accumulate
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import lengths_to_offsets, to_list_array
from martwright.llm.tasks import broadcast_with_worker_cache, text_function
from martwright.llm.vocabularies import MemoCache, read_tokenizer

# Unicode versions disagree on which of these characters are letters, so such texts use the library's pre-tokenizer.
UNSTABLE_UNICODE_BLOCKS = re.compile(
    r"[\u0530-\u1dff\u1f00-\u1fff\u2070-\u218f\u2c00-\U0010ffff]"
)
STABLE_CHARACTERS = UNSTABLE_UNICODE_BLOCKS.sub("", "".join(map(chr, range(0x2C00))))
# Expand the character classes for the standard re module, which lacks Unicode properties but is twice as fast.
LETTER, NUMBER, SPACE = (
    "".join(regex.findall(char_class, STABLE_CHARACTERS))
    for char_class in (r"\p{L}", r"\p{N}", r"\s")
)
# Byte-level pre-tokenization splits a text into pieces that are encoded independently.
PRETOKENIZER_PATTERN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# When truncated, these pieces split into an apostrophe and a letter.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
WHITESPACE_RUN_PATTERN = regex.compile(r"\s\s+")
# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

PIECE_CACHE_SIZE = 600_000
PAIR_CACHE_SIZE = 300_000
# The output takes four bytes per input character.
TEXT_BATCH_SIZE = 1 << 20


def with_prefix_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add or replace ``prefix_tokens``, where index ``n`` is the token count of the first ``n`` characters of ``text``.

    No tokens are added, and a special token's string counts as that token. Null or empty text yields ``[0]``.
    Rows of any length are processed independently and keep their other columns. Empty input returns no rows.
    """
    config = json.loads(read_tokenizer(tokenizer))
    _require_byte_level(config)
    counter_args = config["model"]["merges"], [
        token["content"] for token in config["added_tokens"]
    ]
    get_counter = broadcast_with_worker_cache(
        docs.sparkSession, counter_args, lambda args: PrefixTokenCounter(*args)
    )

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        counts_per_text = [get_counter().counts(text) for text in texts.to_pylist()]
        return to_list_array(
            np.concatenate(counts_per_text),
            lengths_to_offsets([len(counts) for counts in counts_per_text]),
        )

    return docs.withColumn(
        "prefix_tokens",
        text_function(
            count_prefix_tokens, "ARRAY<INT>", "text", chunk_bytes=TEXT_BATCH_SIZE
        ),
    )


def text_token_count() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def prefix_token_count(num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    clamped_length = F.least(
        F.greatest(F.lit(num_chars), F.lit(0)), F.size("prefix_tokens") - 1
    )
    return F.get("prefix_tokens", clamped_length.cast("int")).cast("long")


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens, or 0 if the limit is negative."""
    within_limit = F.transform(
        "prefix_tokens", lambda count: count <= F.greatest(F.lit(max_tokens), F.lit(0))
    )
    position_from_end = F.when(text_token_count() <= max_tokens, 1).otherwise(
        F.array_position(F.reverse(within_limit), True)
    )
    return F.size("prefix_tokens") - position_from_end


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Truncate ``text`` to the longest prefix that encodes to at most ``max_tokens`` tokens."""
    return F.left("text", max_prefix_length(max_tokens).cast("int"))


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    )
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        raise ValueError(
            "prefix counts need a plain byte-level BPE tokenizer, which does not rewrite the text"
        )


class PrefixTokenCounter:
    """Prefix token counter for one tokenizer. Internal token ids 0-255 are bytes; the rest follow in merge order."""

    def __init__(
        self, merges: list[str | list[str]], special_tokens: list[str]
    ) -> None:
        unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
        }
        self._tokens = {bytes([byte]): byte for byte in range(256)}
        self._halves = [(byte, byte) for byte in range(256)]
        for merge in merges:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (
                part.translate(byte_decoder).encode("latin-1") for part in pair
            )
            self._tokens[left + right] = len(self._halves)
            self._halves.append((self._tokens[left], self._tokens[right]))
        self._merged = {
            pair: token for token, pair in enumerate(self._halves[256:], 256)
        }
        self._special = special_tokens and regex.compile(
            r"\L<tokens>", tokens=special_tokens
        )
        self._may_follow = MemoCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._steps = MemoCache(self._steps_of, PIECE_CACHE_SIZE)

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:n]`` for every ``n`` from 0 through ``len(text)``."""
        counts = np.zeros(len(text) + 1, np.int32)
        offset = 0
        for special_match in self._special.finditer(text) if self._special else ():
            start, end = special_match.span()
            # An incomplete special token is encoded as ordinary text.
            counts[offset:end] = counts[offset] + self._ordinary_counts(
                text[offset : end - 1]
            )
            counts[end], offset = counts[start] + 1, end
        counts[offset:] = counts[offset] + self._ordinary_counts(text[offset:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        if not text.isascii() and UNSTABLE_UNICODE_BLOCKS.search(text):
            pieces = [
                text[start:end]
                for _, (start, end) in ByteLevel(
                    add_prefix_space=False
                ).pre_tokenize_str(text)
            ]
        else:
            pieces = PRETOKENIZER_PATTERN.findall(text)
        deltas = b"\0" + b"".join(map(self._steps.__getitem__, pieces))
        counts = np.frombuffer(deltas, np.int8).cumsum(dtype=np.int32)
        # The last character of a whitespace run belongs to the next piece, unless the prefix ends there.
        for run in WHITESPACE_RUN_PATTERN.finditer(text):
            counts[run.end()] = counts[run.start()] + sum(
                array("b", self._steps[run[0]])
            )
        return counts

    def _steps_of(self, piece: str) -> bytes:
        """Return the token count delta for each character of ``piece``, as signed bytes."""
        data = piece.encode()
        get_token_id = self._tokens.get
        is_valid_pair = self._may_follow
        last_tokens, counts, start = [0, data[0]], [0, 1], 0
        for end in range(2, len(data) + 1):
            # This byte usually extends the last token. Otherwise try the shortest suffixes first, as they are likeliest.
            candidate_start = end
            while (
                (token := get_token_id(data[start:end])) is None
                or start
                and not is_valid_pair[last_tokens[start] << 32 | token]
            ):
                start = candidate_start = candidate_start - 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if piece in LONG_CONTRACTIONS:
            counts[2] = 2
        if len(data) > len(piece):
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse order, checking that no merge across the boundary would have taken priority.
        """
        left, right = divmod(packed_pair, 1 << 32)
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
