"""Exact token counts of a byte-pair vocabulary at every prefix of a text.

The encoding of a prefix ends in the one piece that stays apart from the last piece of the encoding before it.
Going through a text, the count at each place therefore follows from an earlier one: no prefix is encoded on its
own, and the whole table of counts costs one pass.  It is stored as one signed byte per character, the change of
the count, and answers where to cut a text for a token budget, or how many tokens a part of it takes, without
encoding anything again.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import text_or_empty
from reelrank.session import ship_package

SPACE_MARK = "▁"  # how vocabularies write a space


class PrefixCounter(dict):
    """Changes of the token count, character by character, under a SentencePiece BPE model.

    Remembers up to ``remember`` stretches of text.  Pieces never reach across a space that follows something else,
    across a line break, or from Latin letters to other characters, so a text's changes are those of its
    stretches put together.
    """

    LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏ"
    STRETCHES = re.compile(rf" *[{LETTERS}]+|\n| *[^{LETTERS} \n]+| +")
    CROSSING = re.compile(rf"[^ ] |\n|[{LETTERS}][^{LETTERS}]|[^{LETTERS} ][{LETTERS}]")

    def __init__(self, model_path: str, remember: int = 500_000, memorable: int = 64):
        super().__init__()
        self.remember, self.memorable = remember, memorable
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(self.model.get_piece_size())
        self.pieces = {self.model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in ids
                       if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        if any(map(self.CROSSING.search, self.pieces)):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.found = ahocorasick.Automaton()
        for piece in self.pieces:
            # the last: whether the piece stays apart from another before it, as far as looked up
            self.found.add_word(piece, (len(piece), piece, {}))
        self.found.make_automaton()
        if max(map(len, self.pieces)) > 127:
            raise ValueError("the vocabulary has pieces of more than 127 characters")

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether ``before`` and ``piece``, side by side, are encoded as these two pieces."""
        wanted = [self.pieces[p] for p in (before, piece) if p]
        # a line break keeps the space that the library puts before every text away from the pieces
        return self.model.encode("\n" + before + piece)[2:] == wanted

    def _changes(self, text: str) -> bytes:
        # of every prefix: its tokens and its last piece, none after characters outside the vocabulary
        counts, last = [0] * (len(text) + 1), [""] * (len(text) + 1)
        done = 0
        for at, (length, piece, apart) in self.found.iter(text):
            if at < done:
                continue
            while done < at:  # such a character takes a token for each of its bytes
                done += 1
                counts[done] = counts[done - 1] + len(text[done - 1].encode())
            before = last[at + 1 - length]
            stays = apart.get(before)
            if stays is None:
                stays = apart[before] = self._stay_apart(before, piece)
            if stays:
                done = at + 1
                counts[done], last[done] = counts[done - length] + 1, piece
        while done < len(text):
            done += 1
            counts[done] = counts[done - 1] + len(text[done - 1].encode())
        return bytes([b - a & 255 for a, b in pairwise(counts)])

    def __missing__(self, text: str) -> bytes:
        changes = self._changes(text)
        if len(text) <= self.memorable:
            if len(self) >= self.remember:
                self.clear()
            self[text] = changes
        return changes

    def changes(self, text: str) -> bytes:
        """One signed byte per character of ``text``: what it adds to the token count."""
        if not text:
            return b""
        # the library puts a space before every text; the first character also brings its share
        changes = b"".join(map(self.__getitem__, self.STRETCHES.findall(" " + text.replace(SPACE_MARK, " "))))
        return bytes([changes[0] + changes[1] & 255]) + changes[2:]


@lru_cache(maxsize=1)
def prefix_counter(model_path: str) -> PrefixCounter:
    """One counter per Python process, so that later tasks find the words of earlier ones."""
    return PrefixCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Token counts of every text: doc_id, n_bytes, n_tokens, changes.

    ``n_tokens`` is what the SentencePiece model at ``model_path`` gives for the whole text, without begin or end
    tokens; spelled-out special tokens are ordinary text.  ``changes`` holds a signed byte per character: their
    sum over the first characters is the exact count of that prefix (see ``tokens_of_prefix`` and
    ``prefix_within``).  Null texts count as empty and have no tokens.  Texts of any length are counted whole,
    in time that grows with the length.  Repeated rows are answered alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def changes(texts: pd.Series) -> pd.Series:
        return texts.map(prefix_counter(model_path).changes)

    @F.pandas_udf("long")
    def total(changes: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(c, dtype=np.int8).sum(dtype=np.int64)) for c in changes], dtype="int64")

    counted = docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), changes(text_or_empty()).alias("changes"))
    return counted.select("doc_id", "n_bytes", total("changes").alias("n_tokens"), "changes")


def tokens_of_prefix(changes: Column, characters: Column) -> Column:
    """Exact token count of a text's first ``characters`` characters (all, if it has fewer)."""
    @F.pandas_udf("long")
    def count(changes: pd.Series, characters: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(c, dtype=np.int8)[:max(n, 0)].sum(dtype=np.int64)) for c, n in zip(changes, characters)], dtype="int64")

    return count(changes, characters)


def prefix_within(changes: Column, budget: Column) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    @F.pandas_udf("long")
    def longest(changes: pd.Series, budget: pd.Series) -> pd.Series:
        fitting = [np.flatnonzero(np.cumsum(np.frombuffer(c, dtype=np.int8), dtype=np.int64) <= b) for c, b in zip(changes, budget)]
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fitting], dtype="int64")

    return longest(changes, budget)
