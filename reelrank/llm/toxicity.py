"""Toxicity scores from a lexicon learned from labelled documents, robust to misspellings.

The lexicon holds word stems that occur (almost) only in toxic documents, found by greedy covering of the
toxic training documents.  To match, a Levenshtein automaton runs over a trie of the stems; its state sets are
built as texts need them and remembered, so most words are settled after a few characters.  How much a match
counts depends on the stem, on whether it is misspelled, and on its surroundings: inside quotation marks or
after words of reporting it is likely a report of abuse and not abuse.  All of these rates are measured on the
training documents.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import staged, text_or_empty
from reelrank.session import ship_package

WORD = re.compile(r"\w[\w@$!*]*")
QUOTE_MARKS = re.compile(r"[\"“”«»„\n]")
CLOSING = {'"': '"', "“": "”", "«": "»", "„": "“"}
REPORTING = frozenset("said says called quoted wrote reported word term insult slur dit disait appelé sagte nannte wort dijo llamó palabra".split())
WHOLE = "\n"  # ends a stem that is a whole word; no word contains it
EXACT, MISSPELLED, LOOSE = 0, 1, 2  # the last: a misspelled stem inside a longer word
UNSEEN_RATE = {EXACT: 0.9, MISSPELLED: 0.6, LOOSE: 0.1}


class StemMatcher:
    """Finds the stem that a word begins with, allowing one edit in stems of five or more characters.

    A stem that ends with ``WHOLE`` matches only the word before that mark.
    """

    def __init__(self, stems: list[str], remember: int = 200_000):
        self.stems, self.remember = stems, remember
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.fuzzy: set[int] = {0}  # nodes on the way to a stem that tolerates an edit
        self.whole = {stem[:-1]: i for i, stem in enumerate(stems) if stem.endswith(WHOLE)}
        for i, stem in enumerate(stems):
            if stem.endswith(WHOLE):
                continue
            node = 0
            for c in stem:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
                if len(stem) >= 5:
                    self.fuzzy.add(node)
            self.ends[node] = i
        self.known: dict[str, tuple[int, int] | None] = {}
        self.steps: dict[tuple[int, str], int] = {}
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.accepts: list[tuple[tuple[int, int], ...]] = []
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        # a stem's character may be missing from the word
        nodes = nodes | {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values() if child in self.fuzzy}
        key = frozenset(nodes)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.accepts.append(tuple(sorted((edits, self.ends[node]) for node, edits in key
                                             if node in self.ends and (not edits or len(self.stems[self.ends[node]]) >= 5))))
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits and node in self.fuzzy:
                after.add((node, 1))  # an extra character in the word
                after.update((child, 1) for child in self.children[node].values() if child in self.fuzzy)
        after = {(n, e) for n, e in after if not e or n in self.fuzzy}
        return self._state(after) if after else -1

    def match(self, word: str) -> tuple[int, int] | None:
        """(stem, EXACT | MISSPELLED | LOOSE) for the best stem at the start of ``word``, or None."""
        if (called := word.rstrip("!")) in self.whole:
            return self.whole[called], EXACT
        if word in self.known:
            return self.known[word]
        state, best = self.start, None
        for i, c in enumerate(word):
            key = (state, c)
            state = self.steps[key] if key in self.steps else self.steps.setdefault(key, self._step(state, c))
            if state < 0:
                break
            for edits, stem in self.accepts[state]:
                kind = EXACT if not edits else MISSPELLED if i + 1 == len(word) else LOOSE
                if best is None or kind < best[1] or kind == best[1] == EXACT:
                    best = (stem, kind)
        if len(self.known) >= self.remember:
            self.known.clear()
        self.known[word] = best
        return best


@dataclass
class ToxicityModel:
    """Stems, and the toxic share of documents by match, by kind of match and without any match."""

    stems: list[str] = field(default_factory=list)
    rates: dict[tuple[int, int, bool], float] = field(default_factory=dict)
    kinds: dict[tuple[int, bool], float] = field(default_factory=lambda: {
        (kind, quoted): rate * (0.4 if quoted else 1.0) for kind, rate in UNSEEN_RATE.items() for quoted in (False, True)})
    no_match: float = 0.05

    def rate(self, stem: int, kind: int, quoted: bool) -> float:
        return self.rates.get((stem, kind, quoted), self.kinds[kind, quoted])


def quotations(text: str) -> list[tuple[int, int]]:
    """(start, end) of the outermost quotations, in order; marks are paired within a line from left to right."""
    found: list[tuple[int, int]] = []
    opened: dict[str, int] = {}  # awaited closing marks and where their quotations began
    for mark in QUOTE_MARKS.finditer(text):
        if mark[0] == "\n":
            opened.clear()
        elif mark[0] in opened:
            start = opened[mark[0]]
            while found and found[-1][0] > start:
                found.pop()
            found.append((start, mark.end()))
            opened = {closing: at for closing, at in opened.items() if at < start}
        elif mark[0] in CLOSING:
            opened.setdefault(CLOSING[mark[0]], mark.start())
    return found


def matches(text: str, matcher: StemMatcher) -> set[tuple[int, int, bool]]:
    """Kinds of matches in a text: (stem, exact or misspelled, reported rather than said)."""
    text = text.lower()
    hits = {w: m for w in set(WORD.findall(text)) if (m := matcher.match(w))}
    if not hits:
        return set()
    quotes = quotations(text)
    found, before, at = set(), [], 0
    for word in WORD.finditer(text):
        if hit := hits.get(word[0]):
            while at < len(quotes) and quotes[at][1] <= word.start():
                at += 1
            inside = at < len(quotes) and quotes[at][0] < word.start()
            found.add((*hit, inside or not REPORTING.isdisjoint(before)))
        before = [*before[-3:], word[0]]
    return found


def learn_stems(examples: list[tuple[bool, str]], clean_weight: float, support: int = 3, precision: float = 0.9,
                frequent: float = 0.02, lengths: range = range(4, 13)) -> list[str]:
    """Word beginnings that mark toxic documents, from (toxic, space-joined distinct words) examples.

    Words shorter than the beginnings count as a whole, since too many longer words begin with them.
    Of all beginnings with the wanted precision, the one in most toxic documents not yet covered is taken
    first, the longest of equals, until the next would add fewer than ``support`` documents.  Others in at least
    the share ``frequent`` of the toxic documents follow, as elsewhere they may occur alone.
    """
    def beginnings(words: str) -> set[str]:
        split = words.split(" ")
        return {w[:n] for w in split for n in lengths if n <= len(w)} | {
            w + WHOLE for w in (w.rstrip("!") for w in split) if 0 < len(w) < lengths.start}

    toxic = [words for is_toxic, words in examples if is_toxic]
    counts: Counter[str] = Counter()
    for words in toxic:
        counts.update(beginnings(words))
    counts = Counter({b: n for b, n in counts.items() if n >= support})
    clean: Counter[str] = Counter()
    for is_toxic, words in examples:
        if not is_toxic:
            clean.update(b for b in beginnings(words) if b in counts)
    marking = {b for b, n in counts.items() if n >= precision * (n + clean_weight * clean[b])}
    docs_of = defaultdict(set)
    for i, words in enumerate(toxic):
        for b in beginnings(words) & marking:
            docs_of[b].add(i)
    queue = [(-len(docs), -len(b), b) for b, docs in docs_of.items()]
    heapq.heapify(queue)
    covered: set[int] = set()
    stems = []
    while queue:
        gain, _, b = heapq.heappop(queue)
        now = len(docs_of[b] - covered)
        if now < support:
            continue
        if now < -gain:
            heapq.heappush(queue, (-now, -len(b), b))
            continue
        stems.append(b)
        covered |= docs_of[b]
    for b in sorted(docs_of, key=lambda b: (-len(docs_of[b]), -len(b), b)):
        if len(docs_of[b]) < max(support, frequent * len(toxic)):
            break
        if not any(b.startswith(s) or s.startswith(b) for s in stems):
            stems.append(b)
    return stems


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, max_per_class: int) -> DataFrame:
    """(toxic, text) of at most ``max_per_class`` labelled documents per class, drawn by a hash of their ids."""
    known = labels.filter(F.col("toxic").isNotNull() & usable).select(F.col("doc_id").alias("labelled_id"), (F.col("toxic") == 1).alias("toxic"))
    drawn = [known.filter(is_toxic).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_per_class)
             for is_toxic in (F.col("toxic"), ~F.col("toxic"))]
    # at most twice max_per_class small rows
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), F.col("doc_id") == F.col("labelled_id")).select("toxic", "text")


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_per_class: int = 4000) -> ToxicityModel:
    """Learn the lexicon and its rates from ``labels`` (doc_id, toxic 0/1) of the documents.

    ``usable`` is a condition on the labels' columns, to hold some out.  Training reads a bounded sample:
    at most ``max_per_class`` toxic and as many clean documents.  Without labelled documents of both
    classes the lexicon is empty and every text gets the same low score.
    """
    usable = F.lit(True) if usable is None else usable
    ship_package(docs.sparkSession)
    sample = staged(training_sample(docs, labels, usable, max_per_class), "toxicity-sample")
    totals = {r["toxic"]: r["count"] for r in labels.filter(F.col("toxic").isNotNull() & usable).groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [" ".join(set(WORD.findall(t.lower()))) for t in batch["text"]]})

    examples = [(r["toxic"], r["words"]) for r in sample.mapInPandas(vocabulary, "toxic boolean, words string").collect()]
    drawn = Counter(toxic for toxic, _ in examples)
    if not drawn[True] or not drawn[False]:
        return ToxicityModel()
    # clean documents are drawn more thinly than toxic ones and count for more
    weight = (totals[False] / drawn[False]) / (totals[True] / drawn[True])
    stems = learn_stems(examples, weight, support=max(3, drawn[True] // 500))

    def observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = StemMatcher(stems)
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"], batch["text"]):
                found = matches(text, matcher)
                # an exact match explains the label, so misspelled ones are judged by documents without any
                telling = {m for m in found if m[1] == EXACT} or found or {(-1, 0, False)}
                rows += [(toxic, *m) for m in telling]
            yield pd.DataFrame(rows, columns=["toxic", "stem", "kind", "quoted"])

    seen: dict[tuple, list[float]] = defaultdict(lambda: [0.0, 0.0])
    observed = sample.mapInPandas(observe, "toxic boolean, stem int, kind int, quoted boolean")
    for r in observed.groupBy("toxic", "stem", "kind", "quoted").count().collect():
        seen[r["stem"], r["kind"], r["quoted"]][r["toxic"]] += r["count"] * (1 if r["toxic"] else weight)
    model = ToxicityModel(stems)
    clean, toxic = seen.pop((-1, 0, False), [0.0, 0.0])
    model.no_match = (toxic + 0.5) / (toxic + clean + 10)
    for kind in UNSEEN_RATE:
        for quoted in (False, True):
            of_kind = [n for (_, k, q), n in seen.items() if (k, q) == (kind, quoted)]
            clean, toxic = (sum(n) for n in zip(*of_kind, (0.0, 0.0)))
            model.kinds[kind, quoted] = (toxic + 4 * model.kinds[kind, quoted]) / (toxic + clean + 4)
    model.rates = {key: (toxic + 4 * model.rate(*key)) / (toxic + clean + 4) for key, (clean, toxic) in seen.items()}
    return model


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Score of the ``text`` column of ``docs``: the toxic share of training documents with its strongest match.

    Null and empty texts score as texts without a match.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = StemMatcher(model.stems)
        for texts in batches:
            yield pd.Series([max([model.no_match, *(model.rate(*m) for m in matches(t, matcher))]) for t in texts], dtype="float64")

    return score(text_or_empty())
