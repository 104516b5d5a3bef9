"""Exact token counts for every prefix of a text, for a BPE tokenizer with an end-of-word suffix.

Counting the full text's tokens that end before a truncation point does not give the truncated text's token count: its
last word merges differently and takes the end-of-word suffix. Dynamic programming covers all prefixes in one pass. A
token sequence is the encoding of its bytes if and only if every adjacent pair is compatible, that is, unchanged when
encoded together. So the last token of a prefix is the unique token ending there that is compatible with the last token
of the preceding prefix, and the count is that prefix's count plus one.
"""

import copy
import json
import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    reverse,
    transform,
    when,
)
from tokenizers import Tokenizer

from txmart.llm.arrays import Ragged, sizes_to_offsets
from txmart.llm.frames import broadcast, make_text_udf
from txmart.llm.tokenizing import BATCH_BYTES, ChunkCache

_PLAIN_WORD = re.compile("([ \t\n\r]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_LATIN_LEAD_BYTE = 0xC3
# A normalisation unit: a run of whitespace, or a base character with its combining characters.
_UNIT = regex.compile(r"\s+|\S[\p{M}\u1160-\u11FF]*")
# Unicode's stream-safe limit on combining marks per character. Each additional mark can reorder all of them.
_MAX_COMBINING_MARKS = 30
# How far back a character can affect pre-tokenization: the length of "'re" minus one.
_SPLIT_REACH = 2
_MAX_CACHE_ENTRIES = 2**19


def with_prefix_counts(docs: DataFrame, tokenizer_config: dict) -> DataFrame:
    """Add `prefix_tokens`, an array whose entry k is the token count of the first k characters of `text`.

    BOS and EOS tokens are not counted, and a special token's string in a text counts as one token. A prefix that ends
    after more than 30 combining marks on a character altered by NFC is counted as if the sequence were complete. All
    other prefixes, and the full text, are exact. A null text is treated as empty and gives [0]. Rows are counted
    independently, and an existing `prefix_tokens` column is replaced.
    """
    counter = broadcast(docs.sparkSession, PrefixTokenCounter(tokenizer_config))
    count_udf = make_text_udf(
        lambda texts: counter.value.count(texts), "array<int>", BATCH_BYTES
    )
    return docs.withColumn("prefix_tokens", count_udf("text"))


def token_count(num_chars: Column | None = None) -> Column:
    """Return the token count of the full text, or of its first `num_chars` characters."""
    if num_chars is None:
        return element_at("prefix_tokens", -1)
    return get(
        "prefix_tokens", least(num_chars, F.size("prefix_tokens") - 1).cast("int")
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens. Counts are not monotonic in length."""
    position_from_end = array_position(
        reverse(transform("prefix_tokens", lambda count: count <= budget)), True
    )
    return F.size("prefix_tokens") - when(token_count() <= budget, 1).otherwise(
        position_from_end
    )


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of `text` that encodes to at most `budget` tokens."""
    return F.left("text", max_prefix_length(budget).cast("int"))


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable Latin-1 bytes represent themselves; the rest count up from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


class WordCounter:
    """Counts tokens for each byte prefix of a word by dynamic programming, reusing the previous word's common prefix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        byte_decoder = _build_byte_decoder()
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # Map each reachable token to the rank of the merge that produces it and that merge's two inputs.
        single_byte_tokens = (
            token
            for name, token in vocab.items()
            if len(name.removesuffix(suffix)) == 1
        )
        self._made = {token: (-1, token, token) for token in single_byte_tokens}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made.setdefault(merged, (rank, left, right))
        # Map each byte suffix of a token to the word-internal and word-final tokens with exactly those bytes.
        self._endings: dict[bytes, list[int | None]] = {}
        for name, token in vocab.items():
            if token in self._made:
                token_bytes = bytes(
                    byte_decoder[symbol] for symbol in name.removesuffix(suffix)
                )
                for start in range(len(token_bytes)):
                    self._endings.setdefault(token_bytes[start:], [None, None])
                self._endings[token_bytes][name.endswith(suffix)] = token
        self._verdicts: dict[int, bool] = {}
        self._begin()

    def fresh(self) -> "WordCounter":
        """Return a new counter that shares the lookup tables, to track another word at the same time."""
        clone = copy.copy(self)
        clone._begin()
        return clone

    def counts(self, word: bytes) -> list[int]:
        """Return the token count of each byte prefix, encoded as a whole word. Valid only until the next call."""
        prefix_length = 0
        for byte, previous_byte in zip(word, self._word):
            if byte != previous_byte:
                break
            prefix_length += 1
        return self.resumed(prefix_length, word[prefix_length:])

    def resumed(self, prefix_length: int, suffix: bytes) -> list[int]:
        """Return `counts` for the first `prefix_length` bytes of the previous word followed by `suffix`."""
        word = self._word[:prefix_length] + suffix
        self._word, last_tokens, inner_counts, final_counts, can_follow = (
            word,
            self._last,
            self._inside,
            self._ended,
            self._follows,
        )
        del (
            last_tokens[prefix_length + 1 :],
            inner_counts[prefix_length + 1 :],
            final_counts[prefix_length + 1 :],
        )
        for end in range(prefix_length + 1, len(word) + 1):
            start = end
            inner_found = False
            final_found = False
            while not (inner_found and final_found):
                start -= 1
                inner, final = self._endings[word[start:end]]
                if (
                    not inner_found
                    and inner is not None
                    and (not start or can_follow(last_tokens[start], inner))
                ):
                    inner_found = True
                    last_tokens.append(inner)
                    inner_counts.append(inner_counts[start] + 1)
                if (
                    not final_found
                    and final is not None
                    and (not start or can_follow(last_tokens[start], final))
                ):
                    final_found = True
                    final_counts.append(inner_counts[start] + 1)
        return final_counts

    def _begin(self) -> None:
        self._word, self._last, self._inside, self._ended = b"", [0], [0], [0]

    def _follows(self, left: int, right: int) -> bool:
        is_compatible = self._verdicts.get(cache_key := left * 1_000_003 + right)
        if is_compatible is None:
            if len(self._verdicts) > _MAX_CACHE_ENTRIES:
                self._verdicts.clear()
            is_compatible = self._verdicts[cache_key] = self._stay_apart(
                left, right, math.inf
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. Each pair exposed at the boundary would have been merged
        if its rank preceded that of the merge that consumed one of its tokens.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


class PrefixTokenCounter:
    """Maps per-word token counts to character offsets in raw text. `tokenizers` only normalises and pre-tokenizes."""

    def __init__(self, config: dict):
        normalisers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        if not config["model"].get("end_of_word_suffix") or normalisers != [
            "NFC",
            "Replace",
            "Lowercase",
        ]:
            raise ValueError(
                "expected a lower-casing byte-level BPE tokenizer with word ends, like that of CLIP"
            )
        self._definition = json.dumps(config)
        specials = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._special = re.compile(f"({specials or '(?!)'})")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _words(self) -> WordCounter:
        return WordCounter(json.loads(self._definition)["model"])

    @cached_property
    def _steps(self) -> ChunkCache:
        return ChunkCache(self._steps_of_chunks)

    def count(self, texts: Ragged) -> pa.Array:
        """Return the token counts of all prefixes of each text, including the empty prefix."""
        deltas = self._steps(texts)
        resets = -np.append(0, deltas.sums(deltas.values))[:-1]
        counts = np.cumsum(
            np.insert(deltas.values, deltas.bounds[:-1], resets), dtype=np.int32
        )
        return Ragged(counts, sizes_to_offsets(deltas.sizes + 1)).to_lists()

    def _steps_of_chunks(self, chunks: list[str]) -> Ragged:
        """Return the token count delta for each character of each chunk."""
        flat_counts = []
        for chunk in chunks:
            flat_counts += self._after_each_character(chunk)
        counts = np.array(flat_counts, np.int32)
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return Ragged(deltas, offsets)

    def _after_each_character(self, chunk: str) -> list[int]:
        if plain_match := _PLAIN_WORD.fullmatch(chunk):
            word = plain_match[2].lower().encode()
            counts = self._words.counts(word)[1:]
            if not chunk.isascii():
                counts = [
                    count
                    for count, byte in zip(counts, word)
                    if byte != _LATIN_LEAD_BYTE
                ]
            return [0] * plain_match.end(1) + counts
        counts, base_count, parts = [], 0, self._special.split(chunk)
        for text, special_token in zip(parts[::2], [*parts[1::2], ""], strict=True):
            # An incomplete special token is encoded as ordinary text.
            text_counts = self._ordinary(text + special_token[:-1])
            counts += [base_count + count for count in text_counts[1:]]
            base_count += text_counts[len(text)] + 1
            counts += [base_count] * bool(special_token)
        return counts

    def _ordinary(self, text: str) -> list[int]:
        """Return the token counts of all prefixes of a text that contains no special tokens."""
        normalised, counts, word_starts = (
            self._tokenizer.normalizer.normalize_str(text),
            [0],
            [0],
        )
        for start, end in self._word_spans(normalised):
            base_count, word_counts = counts[-1], self._words.counts(
                normalised[start:end].encode()
            )
            counts += [base_count] * (start + 1 - len(counts))
            counts += [
                base_count + word_counts[size]
                for size in accumulate(
                    len(char.encode()) for char in normalised[start:end]
                )
            ]
            word_starts.append(start)
        counts += counts[-1:] * (len(normalised) + 1 - len(counts))
        if text.isascii() and len(text) == len(normalised):
            return counts
        lengths, incomplete = self._normal_prefixes(text)
        raw_counts = [
            counts[min(size, len(normalised))] for size in lengths[:-1]
        ] + counts[-1:]
        for end, count in zip(
            incomplete,
            self._with_tails(normalised, word_starts, counts, incomplete.values()),
            strict=True,
        ):
            raw_counts[end] = count
        return raw_counts

    def _word_spans(self, normalised: str) -> list[tuple[int, int]]:
        return [
            span
            for _, span in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def _normal_prefixes(
        self, text: str
    ) -> tuple[list[int], dict[int, tuple[int, str]]]:
        """Return each prefix's normalised length, and the prefixes that end inside a combining sequence.

        Such a prefix normalises to a prefix of the normalised text followed by its own, different suffix.
        """
        normalise = self._tokenizer.normalizer.normalize_str
        lengths = [0]
        incomplete = {}
        for unit in _UNIT.findall(text):
            needs_nfc = not (unit.isspace() or unicodedata.is_normalized("NFC", unit))
            for size in range(
                1, min(len(unit), _MAX_COMBINING_MARKS + 2) if needs_nfc else 0
            ):
                incomplete[len(lengths) - 1 + size] = lengths[-1], normalise(
                    unit[:size]
                )
            for segment in [unit] if needs_nfc or unit.isspace() else unit:
                lengths += [lengths[-1] + len(normalise(segment))] * len(segment)
        return lengths, incomplete

    def _with_tails(
        self,
        normalised: str,
        word_starts: list[int],
        counts: list[int],
        prefixes: Iterable[tuple[int, str]],
    ) -> Iterator[int]:
        """Yield the token count of `normalised[:offset] + suffix` for each ascending prefix, re-splitting only its end."""
        for start, group in groupby(
            prefixes,
            lambda p: word_starts[
                bisect_right(word_starts, max(p[0] - _SPLIT_REACH, 0)) - 1
            ],
        ):
            counter = self._words.fresh()
            cursor = start
            stable_length = 0
            for offset, suffix in group:
                # A split that starts this far inside a word cannot mistake an apostrophe for a contraction.
                split_start = max(start, offset - 3 * _SPLIT_REACH)
                stable_bytes, rest = (
                    normalised[cursor:split_start].encode(),
                    normalised[split_start:offset] + suffix,
                )
                first_word, *other_words = [
                    rest[low:high].encode() for low, high in self._word_spans(rest)
                ] or [b""]
                trailing_count = sum(
                    self._words.counts(word)[-1] for word in other_words
                )
                yield counts[start] + counter.resumed(
                    stable_length, stable_bytes + first_word
                )[-1] + trailing_count
                cursor = split_start
                stable_length = stable_length + len(stable_bytes)
