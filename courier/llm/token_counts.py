"""Exact token counts at every prefix of a text.

For byte-pair encoding, the last token of a prefix follows from the last
tokens of shorter prefixes: token t may follow token s exactly if encoding
both together gives them back.  One pass over a word so finds the number of
tokens of each of its prefixes.  A text's counts are stored as one signed
byte per character, the change against the prefix before.  How many tokens a
truncated text has, and how much of a text fits a budget, is then read from
the stored counts without encoding anything again.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space as Unicode has it: unlike \s, without the separators U+001C to U+001F.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# No word of the vocabulary's split reaches across the end of a unit: after a
# letter or digit, a full stop or comma starts a new one.
UNITS = re.compile(rf"{SPACE}*+[^\W_]++(?=[.,])|{SPACE}*{OTHER}+|{SPACE}+")
LEADING = re.compile(f"{SPACE}*")


class PrefixCounter:
    """Token counts at all prefixes, for a byte-level BPE vocabulary in a ``tokenizers`` file.

    Special tokens written out in a text count as one token, as the library
    has it by default.  About ``most_bytes`` of memory hold what is known of
    units met before.
    """

    def __init__(self, path: str, most_bytes: int = 250_000_000):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        merges = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        vocabulary = stored["model"]["vocab"]
        # Every beginning of a token, and whether it is a token itself.
        self.begins = {token[:n]: False for token in vocabulary for n in range(1, len(token))} | dict.fromkeys(vocabulary, True)
        self.special = [t["content"] for t in stored["added_tokens"]]
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.split_words = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.space = self.split_words(" ")[0][0]
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.most_bytes, self.held = most_bytes, 0

    def merged(self, symbols: str) -> list[str]:
        """The tokens of a short string of byte symbols, by applying merges in order of rank."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.ranks.get((a, b), len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, token: str) -> bool:
        if len(self.follows) > self.most_bytes // 250:
            self.follows.clear()
        found = self.merged(before + token) == [before, token] if before else self.merged(token) == [token]
        self.follows[before, token] = found
        return found

    def word_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word of byte symbols; index 0 is the empty prefix."""
        begins, follows, size = self.begins, self.follows, len(word)
        counts, last = [0] * (size + 1), [""] * (size + 1)
        for start in range(size):
            before, count = last[start], counts[start] + 1
            for end in range(start + 1, size + 1):
                token = word[start:end]
                whole = begins.get(token)
                if whole is None:
                    break
                if whole and not last[end]:
                    fits = follows.get((before, token))
                    if self.may_follow(before, token) if fits is None else fits:
                        last[end], counts[end] = token, count
        return counts

    def plain_counts(self, text: str) -> list[int]:
        """Tokens of each prefix of a text without special tokens, made of white space and then other characters."""
        counts = [0] * (len(text) + 1)

        def fill(part: str, first: int) -> None:
            base = 0
            for word, (start, end) in self.split_words(part):
                found, at = self.word_counts(word), 0
                for i in range(start, end):
                    at += len(text[i].encode())
                    if i >= first:
                        counts[i + 1] = base + found[at]
                base += found[-1]

        spaces = LEADING.match(text).end()
        if 1 < spaces < len(text):  # a run of white space is one word until something else follows it
            fill(text[:spaces], 0)
            fill(text, spaces)
        else:
            fill(text, 0)
        return counts

    def unit_counts(self, unit: str) -> list[int]:
        """Tokens of each prefix of a unit, which may hold special tokens."""
        counts, start = [0], 0
        for match in self.split_special.finditer(unit):
            base, plain = counts[-1], unit[start:match.start()]
            counts += [base + n for n in self.plain_counts(plain)[1:]]
            before = counts[-1]
            # Until its last character, a special token is ordinary text.
            counts += [base + self.plain_counts(plain + match[0][:n])[-1] for n in range(1, len(match[0]))]
            counts.append(before + 1)
            start = match.end()
        base = counts[-1]
        return counts + [base + n for n in self.plain_counts(unit[start:])[1:]]

    def unit_changes(self, unit: str) -> bytes:
        bare = unit.removeprefix(" ")
        if bare.isascii() and bare.isalpha():  # one word
            counts = self.word_counts(self.space + bare if len(bare) < len(unit) else bare)
        else:
            counts = self.unit_counts(unit)
        return bytes([b - a & 255 for a, b in zip(counts, counts[1:])])

    def changes(self, text: str) -> bytes:
        """The change of the token count at each character, as a signed byte."""
        units = UNITS.findall(text)
        new = set(units).difference(self.known)
        if self.held > self.most_bytes:
            self.known.clear()
            self.held, new = 0, set(units)
        for unit in new:
            self.known[unit] = self.unit_changes(unit)
            self.held += 2 * len(unit) + 200
        return b"".join(map(self.known.__getitem__, units))


def total(changes: bytes) -> int:
    return int(np.frombuffer(changes, np.int8).sum(dtype=np.int64))


@lru_cache(maxsize=1)
def counter_for(path: str) -> PrefixCounter:
    """One counter per Python worker: what it remembers serves all its tasks."""
    return PrefixCounter(path)


def prefix_counts(text: Column, tokenizer_path: str) -> Column:
    """``struct<n_tokens, changes>``: tokens of each whole text, and its stored prefix counts.

    A null text counts as empty.
    """
    @F.arrow_udf("struct<n_tokens: bigint, changes: binary>")
    def counted(texts: pa.Array) -> pa.Array:
        counter = counter_for(tokenizer_path)
        rows = [counter.changes(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(map(total, rows), pa.int64()), pa.array(rows, pa.binary())],
            ["n_tokens", "changes"])

    return counted(text)


def tokens_within(changes: Column, characters: Column) -> Column:
    """Tokens of the first ``characters`` characters of each text, from its stored counts."""
    @F.arrow_udf("bigint")
    def within(stored: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([total(s[:max(e, 0)]) if s is not None and e is not None else None
                         for s, e in zip(stored.to_pylist(), ends.to_pylist())], pa.int64())

    return within(changes, characters)


def longest_within(changes: Column, budget: int) -> Column:
    """Characters of the longest prefix of each text that has at most ``budget`` tokens."""
    @F.arrow_udf("bigint")
    def longest(stored: pa.Array) -> pa.Array:
        found = []
        for s in stored.to_pylist():
            counts = np.cumsum(np.frombuffer(s or b"", np.int8), dtype=np.int64)
            fitting = np.flatnonzero(counts <= budget)
            found.append(int(fitting[-1]) + 1 if len(fitting) else 0)
        return pa.array(found, pa.int64())

    return longest(changes)
