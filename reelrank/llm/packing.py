"""Packing documents into token sequences of a fixed length, in their order.

Documents are laid end to end and cut into windows.  Where to cut is chosen by dynamic programming over the
document and sentence ends: a window costs its padding, a cut inside a document costs a penalty, and a cut
inside a sentence (a full window followed by the rest) a higher one.  The best previous cut within reach is
kept in a monotone queue, so the time is linear in the number of boundaries.

Every task packs its own part of the table as it streams past; nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import text_or_empty
from reelrank.session import ship_package

SENTENCE_CUT, HARD_CUT = 1, 8  # penalties in tokens of padding
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


# The vocabulary's one special token; rank files leave it out.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
# How a byte-level BPE splits text before merging bytes.
SPACE_CHARACTERS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairTokenizer(dict):
    """Token ids of whole texts by the merge ranks in a ``.tiktoken`` file; a spelled-out end-of-text mark is one token.

    Remembers the ids of up to ``remember`` words.  The split never joins characters across a single space that
    stands before a word, so texts are put together from words; where such a space follows or ends other white
    space, the text is encoded whole.
    """

    SPACES = re.compile(r"\s (?!\S)")
    LONG_SPACE = re.compile(f"[{SPACE_CHARACTERS}]{{10000,}}")

    def __init__(self, ranks_path: str, end_id: int = 0, remember: int = 500_000):
        super().__init__()
        self.remember = remember
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.end_of_text = np.array([END_OF_TEXT_ID], dtype="<u4").tobytes()
        self.ends_sentence = np.zeros(max(*ranks.values(), END_OF_TEXT_ID) + 1, dtype=bool)
        self.starts_word = self.ends_sentence.copy()
        for token, rank in ranks.items():
            self.ends_sentence[rank] = token.endswith((b".", b"!", b"?"))
            self.starts_word[rank] = token.startswith((b" ", b"\n"))

    def _ids(self, text: str) -> bytes:
        ids, at = array("I"), 0
        # The library's split runs out of stack on very long white space.  It would keep such a run together, less
        # its last character if more text follows.
        for run in self.LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids.extend(self.encoding.encode_ordinary(text[at:run.start()]))
            ids.extend(self.encoding._encode_single_piece(text[run.start():end]))
            at = end
        ids.extend(self.encoding.encode_ordinary(text[at:]))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.remember:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def _plain(self, text: str) -> bytes:
        first, *words = [text] if self.SPACES.search(text) else text.split(" ")
        return b"".join([self._ids(first), *map(self.__getitem__, words)])

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, followed by the end id."""
        return np.frombuffer(self.end_of_text.join(map(self._plain, text.split(END_OF_TEXT))) + self.end, dtype="<u4")

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Positions just after a sentence's last token."""
        return np.flatnonzero(self.ends_sentence[ids[:-1]] & self.starts_word[ids[1:]]) + 1


def choose_cuts(at: list[int], penalty: list[int], window: int, hard: int = HARD_CUT) -> list[int]:
    """Window starts (and the end) with the least padding plus penalties.

    ``at`` holds the boundaries in order, from 0 to the end, no two more than ``window`` apart; ``penalty`` what a
    cut at each costs.  Two windows may also share a stretch between boundaries: the first is then full and
    ends anywhere, at the price ``hard``.
    """
    least, previous = [0] * len(at), [0] * len(at)
    one: deque[int] = deque()  # boundaries within one window, by increasing least cost
    two: deque[int] = deque()  # boundaries between one and two windows back
    waiting = 0                # the first boundary still within one window
    for j in range(1, len(at)):
        here = at[j]
        cost = least[j - 1] + at[j - 1]
        while one and least[one[-1]] + at[one[-1]] >= cost:
            one.pop()
        one.append(j - 1)
        while here - at[waiting] > window:
            cost = least[waiting] + at[waiting]
            while two and least[two[-1]] + at[two[-1]] >= cost:
                two.pop()
            two.append(waiting)
            waiting += 1
        while one[0] < waiting:
            one.popleft()
        while two and here - at[two[0]] > 2 * window:
            two.popleft()
        i = one[0]
        best = least[i] + at[i] + window
        if two and (shared := least[two[0]] + at[two[0]] + 2 * window + hard) < best:
            i, best = two[0], shared
        least[j], previous[j] = best - here + penalty[j], i
    cuts, j = [at[-1]], len(at) - 1
    while j:
        i = previous[j]
        if at[j] - at[i] > window:
            cuts.append(at[i] + window)
        cuts.append(at[i])
        j = i
    return cuts[::-1]


def boundaries(lengths: np.ndarray, sentence_ends: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    """Document ends, sentence ends, and further places in stretches longer than a window, with their penalties."""
    doc_ends = np.concatenate(([0], np.cumsum(lengths)))
    places = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > window)
    filled = [np.arange(places[i] + window, places[i + 1], window) for i in wide]
    hard = np.concatenate(filled) if filled else np.array([], dtype=np.int64)
    at = np.union1d(places, hard)
    penalty = np.full(len(at), SENTENCE_CUT)
    penalty[np.searchsorted(at, hard)] = HARD_CUT
    penalty[np.searchsorted(at, doc_ends)] = 0
    return at.tolist(), penalty.tolist()


class Packer:
    """Packs a stream of documents; a window left open waits for the next ones."""

    def __init__(self, tokenizer: BytePairTokenizer, window: int, first_id: int):
        self.tokenizer, self.window, self.next_id = tokenizer, window, first_id
        self.open: list[tuple[int, int, int, np.ndarray]] = []  # (doc_id, start, doc_tokens, ids)

    def pack(self, doc_ids: list[int], texts: list[str], last: bool = False) -> pd.DataFrame:
        ids = map(self.tokenizer.encode, texts)
        parts = [*self.open, *((doc, 0, len(x), x) for doc, x in zip(doc_ids, ids))]
        self.open = []
        if not parts:
            return pd.DataFrame([], columns=[c.split()[0] for c in PIECES.split(", ")])
        stream = np.concatenate([p[3] for p in parts])
        lengths = np.array([len(p[3]) for p in parts])
        starts = np.concatenate(([0], np.cumsum(lengths)))
        cuts = np.array(choose_cuts(*boundaries(lengths, self.tokenizer.sentence_ends(stream), self.window), self.window))
        if not last:
            # the last window may still be filled
            end = cuts[-2] if cuts[-1] - cuts[-2] < self.window else cuts[-1]
            for k in range(int(np.searchsorted(starts, end, side="right")) - 1, len(parts)):
                doc, start, total, x = parts[k]
                skip = max(int(end - starts[k]), 0)
                self.open.append((doc, start + skip, total, x[skip:].copy()))
            cuts = cuts[cuts <= end]
        edges = np.union1d(starts[starts <= cuts[-1]], cuts)
        begin, length = edges[:-1], np.diff(edges)
        part = np.searchsorted(starts, begin, side="right") - 1
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        raw = memoryview(stream).cast("B")
        pieces = pd.DataFrame({
            "doc_id": np.array([p[0] for p in parts], dtype=np.int64)[part],
            "start": begin - starts[part] + np.array([p[1] for p in parts])[part],
            "length": length,
            "ids_crc32": np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], dtype=np.int64),
            "doc_tokens": np.array([p[2] for p in parts])[part],
            "sequence_id": self.next_id + sequence,
            "offset": begin - cuts[sequence]})
        self.next_id += len(cuts) - 1
        return pieces


def pack_documents(docs: DataFrame, ranks_path: str, window: int = 1024, end_id: int = 0, together: int = 1000) -> DataFrame:
    """Lay all documents into sequences of at most ``window`` tokens and say which piece lies where.

    Every document is followed by ``end_id``.  A piece is a stretch of one document within one sequence:
    doc_id, start (tokens of the document before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id, offset in the sequence.  Null and empty texts are a lone end id;
    a null doc_id is reported as -1.
    Repeated rows are packed as often as they occur; an empty table gives no rows; other columns are ignored.

    Tasks pack ``together`` documents at a time and number sequences from their partition's id, so at most one
    sequence per partition of ``docs`` stays short for want of documents.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(BytePairTokenizer(ranks_path, end_id), window, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, len(batch), together):
                rows = batch.iloc[at:at + together]
                yield packer.pack(rows["doc_id"].tolist(), rows["text"].tolist())
        yield packer.pack([], [], last=True)

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), text_or_empty().alias("text")).mapInPandas(pack, PIECES)
