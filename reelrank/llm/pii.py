"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Matches that pass their format's own check are always reported.  The other candidates (numbers that fail the
check, national phone numbers) are put to weak labelers: how such data is usually written, lists of known
beginnings or endings, and words before the match.  Expectation-maximisation over the labelers' votes on these
candidates in the whole corpus estimates how far each can be trusted; its posteriors train a span classifier that
also sees the neighbouring characters, and the candidates it accepts are reported too.  Matches that pass the check
take no part in the training: they would only teach that everything else is false.

Texts are read once, with built-in functions only.  Models are fitted to counts of vote patterns, whose
number is fixed by the features, not by the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import let, staged, text_or_empty

# Endings of host names, first digits of card issuers and calling codes that speak for a real address or number.
HOST_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|be|pl|pt|se|us|ca|au|br|mx|in|jp|cn"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38"
CALLING_CODES = "1|7|20|27|3[0-46-9]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found (``pattern``), checked and supported by other evidence."""

    name: str
    hint: str                            # texts without this substring pattern hold no match
    pattern: str
    passes: Callable[[Column], Column]   # the format's own check
    usual: str                           # how such data is usually written, apart from the check
    known: str                           # gazetteer pattern on the match
    context: str                         # words just before a match


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a short string of digits has a valid Luhn checksum."""
    def part(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

    digits = F.transform(F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    return F.aggregate(F.transform(digits, part), F.lit(0), lambda total, part: total + part) % 10 == 0


def _card_passes(match: Column) -> Column:
    return let(_digits(match), lambda d: F.when(F.length(d).between(13, 19), luhn_valid(d)).otherwise(False))


def _phone_passes(match: Column) -> Column:
    return match.startswith("+") & F.length(_digits(match)).between(9, 15)


# Possessive quantifiers and anchors at the start of a run keep matching linear in the length of the text.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), r"@", rf"(?i)\.(?:{HOST_ENDINGS})$", r"(?i)mail|contact|write|reach|address"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$", r"^(?!0|127\.|2[4-9][0-9]\.)", r"(?i)\bip\b|host|server|login|from"),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++",
         _card_passes, r"^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", rf"^(?:{CARD_ISSUERS})", r"(?i)card|visa|master|credit|debit|payment"),
    Kind("phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]|(?<![0-9A-Za-z.-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         _phone_passes, r"^\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}$", rf"^\+(?:{CALLING_CODES})|^\(?[2-9](?!11)[0-9]{{2}}", r"(?i)phone|tel\b|call|mobile|cell|fax|contact"),
)
VOTES = ("usual", "known", "context")
FEATURES = (*VOTES, "apart", "grouped")


def running_total(values: Column) -> Column:
    """Running sums of an array in a logarithmic number of passes."""
    def add_shifted(sums: Column, k: Column) -> Column:
        shift = F.pow(F.lit(2), k).cast("int")
        shifted = F.slice(F.concat(F.array_repeat(F.lit(0), shift), sums), 1, F.size(sums))
        return F.zip_with(sums, shifted, lambda a, b: a + b)

    passes = F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), passes), values, add_shifted)


def candidate_spans(text: Column, kind: Kind, number: int) -> Column:
    """Every match of the kind's pattern: position in code points (end exclusive), check and features."""
    def describe(found: Column, gaps: Column) -> Column:
        ends = running_total(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))

        def span(m: Column, i: Column, end: Column) -> Column:
            before, after = F.get(gaps, i), F.get(gaps, i + 1)
            passes = F.coalesce(kind.passes(m), F.lit(False))
            return F.struct(
                F.lit(number).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), passes.alias("base"),
                m.rlike(kind.usual).alias("usual"), m.rlike(kind.known).alias("known"),
                F.right(before, F.lit(30)).rlike(kind.context).alias("context"),
                (~F.right(before, F.lit(1)).rlike(r"\w") & ~F.left(after, F.lit(1)).rlike(r"\w")).alias("apart"),
                m.rlike(r"[\x20.()-]").alias("grouped"))

        return let(ends, lambda e: F.transform(found, lambda m, i: span(m, i, F.get(e, i))))

    spans = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, kind.pattern), lambda gaps: describe(found, gaps))))
    return F.when(text.rlike(kind.hint), spans)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the candidates of all kinds, by kind and position."""
    def every(text: Column) -> Column:
        kinds = F.array(*[candidate_spans(text, kind, i) for i, kind in enumerate(KINDS)])
        return F.flatten(F.filter(kinds, lambda spans: spans.isNotNull()))

    return docs.select("doc_id", let(text_or_empty(), every).alias("spans"))


def fit_reliabilities(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """Posterior of being personal data for each (votes, count), by expectation-maximisation.

    Labelers are taken as independent given the truth.  They start as better than chance (0.8 against 0.2),
    and a few imaginary votes at those rates keep rare kinds from drifting.
    """
    share, hit, false = 0.5, [0.8] * len(VOTES), [0.2] * len(VOTES)
    posterior = []
    for _ in range(rounds):
        posterior = []
        for votes, _count in patterns:
            yes = share * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
            no = (1 - share) * math.prod(f if v else 1 - f for v, f in zip(votes, false))
            posterior.append(yes / (yes + no))
        true = sum(p * n for p, (_, n) in zip(posterior, patterns))
        total = sum(n for _, n in patterns)
        share = (true + 5) / (total + 10)
        hit = [(8 + sum(p * n for p, (v, n) in zip(posterior, patterns) if v[k])) / (10 + true) for k in range(len(VOTES))]
        false = [(2 + sum((1 - p) * n for p, (v, n) in zip(posterior, patterns) if v[k])) / (10 + total - true) for k in range(len(VOTES))]
    return posterior


def fit_span_classifier(patterns: list[tuple[tuple[int, ...], float]]) -> list[float]:
    """Log-odds weights (bias, then one per feature) learned from the labelers' posteriors.

    A naive Bayes classifier over all features: its training labels are the posteriors, not hand-made ones.
    """
    posterior = fit_reliabilities([(features[:len(VOTES)], n) for features, n in patterns])
    true = sum(p * n for p, (_, n) in zip(posterior, patterns))
    false = sum(n for _, n in patterns) - true
    bias, weights = math.log((true + 1) / (false + 1)), []
    for k in range(len(FEATURES)):
        on = ((8 if k < len(VOTES) else 5) + sum(p * n for p, (f, n) in zip(posterior, patterns) if f[k])) / (10 + true)
        # without counter-examples a labeler keeps its first rate and any other feature says nothing
        prior = 0.2 if k < len(VOTES) else on
        off = (10 * prior + sum((1 - p) * n for p, (f, n) in zip(posterior, patterns) if f[k])) / (10 + false)
        bias += math.log((1 - on) / (1 - off))
        weights.append(math.log(on / off) - math.log((1 - on) / (1 - off)))
    return [bias, *weights]


def train(found: DataFrame) -> dict[int, list[float]]:
    """Classifier weights per kind, from counts of feature patterns over all candidates that fail their check."""
    counts = (found.select(F.explode("spans").alias("s")).filter("not s.base").groupBy("s.kind", *[f"s.{f}" for f in FEATURES]).count().collect())
    return {i: fit_span_classifier([(tuple(int(r[f]) for f in FEATURES), r["count"]) for r in counts if r["kind"] == i])
            for i in sorted({r["kind"] for r in counts})}


def _accepted(span: Column, models: dict[int, list[float]], confidence: float) -> Column:
    least, verdict = math.log(confidence / (1 - confidence)), F.lit(False)
    for number, (bias, *weights) in models.items():
        score = sum((F.when(span[f], w).otherwise(0.0) for f, w in zip(FEATURES, weights)), F.lit(bias))
        verdict = F.when(span["kind"] == number, score >= least).otherwise(verdict)
    return verdict


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, confidence: float = 0.9) -> DataFrame:
    """Personal data of every document: counts and positions.

    Returns doc_id, n_email, n_ip, n_card and n_phone (matches that pass their format's check), base_sha256
    (digest of their list), and spans (the list of these and of what the classifier accepts with ``confidence``) as
    ``kind:start:end`` in code points, by kind and position.  Null and empty texts, or a table without any
    match, give zero counts and empty lists.  Repeated rows are answered alike; other columns are ignored.
    """
    found = staged(candidates(docs), "personal-data")
    models = train(found)
    base = F.filter("spans", lambda s: s["base"])
    spans = F.filter("spans", lambda s: s["base"] | _accepted(s, models, confidence))
    count = lambda i: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == i))).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
