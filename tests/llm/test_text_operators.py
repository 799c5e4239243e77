"""Text operators against plain versions, on small made-up documents with odd rows among them."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import chat, components, exact_dedup, mixing, packing, pii, quality, secret_scan, simhash, toxicity, url_filter

SCHEMA = "doc_id long, text string, source string, kept string, `count` long, times string"


def made_up_texts():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "é", "Sol", "qu"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() + rng.choice(["", "", ".", ",\n"]) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += texts[:10] + [t.upper() for t in texts[5:12]] + [t.replace(" ", "  ", 1) for t in texts[:5]] + [t + " ta" for t in texts[20:40]]
    return [*texts, None, None, "", " \n\t", "x", "É", "é", "word " * 30_000, "a b c d e f g h\n" * 40, "😀 a@b.co 1.2.3.4"]


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like the operators' own must not disturb them
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", "k", i, "t") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_duplicates_match_folded_texts(docs):
    texts, groups = texts_of(docs), {}
    for i, t in texts.items():
        groups.setdefault(fold(t), []).append(i)
    for r in exact_dedup.find_exact_duplicates(docs).collect():
        same = groups[fold(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(fold(texts[r.doc_id]).encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_chunks_with_one_identifier_are_told_apart(spark):
    recipes = spark.createDataFrame(
        [(1, "a", [5, 6], [b"x", b"y"]), (2, "b", [5, 6], [b"z", b"y"]), (3, "a", [5, 6], [b"x", b"y"])],
        "doc_id long, text_sha256 string, recipe array<long>, digests array<binary>")
    got = {r.doc_id: r.keep_id for r in exact_dedup.find_exact_duplicates(None, recipes).collect()}
    assert got == {1: 3, 2: 2, 3: 3}


def test_near_duplicates_match_all_pairs(docs):
    texts = texts_of(docs)

    def fingerprint(text):
        words = [fold(w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else [0]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


@pytest.mark.parametrize("block", [4096, 16])
def test_all_close_fingerprints_are_connected(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)  # a small block deals crowded buckets out over several tasks
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(15)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2)
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    values = np.array(signed, dtype=np.int64).view(np.uint64)
    for i, p in enumerate(signed):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2):
            assert roots.get(p, p) == roots.get(signed[j], signed[j])
    assert all(np.bitwise_count(np.uint64(r.a & (2**64 - 1)) ^ np.uint64(r.b & (2**64 - 1))) <= 64 for r in links.collect())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components.component_roots(links).collect()}
    assert got == {**{i: 1 for i in range(2, 201)}, 500: 400}
    assert components.component_roots(links.limit(0)).count() == 0


def test_quality_counts_match_a_plain_version(docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    texts = texts_of(docs)
    for r in quality.judge_quality(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(texts[r.doc_id])
        assert r.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0]) and not (r.kept and r.base_failed)


def test_weak_documents_fall_with_their_host(spark):
    good, weak = "plain words of a page " * 5, "plain words of a page ####### "
    distinct = lambda base, i: " ".join(f"{w}{i}{k}" for k, w in enumerate((base * 6).split()))
    rows = [(i, distinct(weak, i), "bad") for i in range(50)] + [(100, distinct(good, 1), "bad"), (101, distinct(weak, 7), "fine")]
    rows += [(200 + i, distinct(good, i), "fine") for i in range(50)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[100] and kept[101] and kept[200] and not kept[5]


def test_personal_data_matches_plain_patterns(spark):
    # invented addresses and numbers
    texts = ["a@b.c_x@d.e f@g.h", "1.2.3.4.5 999.1.1.1 0255.1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112", None, "",
             "+1 (559) 555-3817 x +12 3", "é😀 a@b.co 😀 1.2.3.4", "9" * 5000 + " " + "a" * 5000, "+1-2-3-4-5-6-7-8-9-"]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    base = {0: "email:0:5,email:5:11,email:12:17", 1: "ip:0:7,ip:20:30", 2: "card:0:19", 5: "phone:0:17", 6: "email:3:9,ip:12:19", 8: "phone:0:18"}
    for i in range(len(texts)):
        assert got[i].base_sha256 == hashlib.sha256(base.get(i, "").encode()).hexdigest()
        assert set(base.get(i, "").split(",")) <= set(got[i].spans.split(","))


def test_labelers_that_agree_are_trusted():
    patterns = [((1, 1, 1), 80), ((1, 1, 0), 60), ((0, 0, 0), 200), ((0, 0, 1), 20), ((0, 1, 0), 10)]
    posterior = dict(zip([p for p, _ in patterns], pii.fit_reliabilities(patterns)))
    assert posterior[1, 1, 1] > 0.99 and posterior[1, 1, 0] > 0.9 and posterior[0, 0, 0] < 0.01 and posterior[0, 0, 1] < 0.2


def test_secrets_need_structure():
    # made-up credentials
    header = "eyJhbGciOiJIUzI1NiJ9"
    assert [k for _, k, _ in secret_scan.find_secrets(f"{header}.eyJhIjoxfQ.c2ln")] == [4]
    assert secret_scan.find_secrets("eyJub3QiOjF9.eyJhIjoxfQ.c2ln") == []
    key = bytes([0x30, 0x17, 0x02, 0x01, 0x00, 0x04, 0x10]) + bytes(16) + bytes([0x05, 0x00]) 
    assert secret_scan.is_key(bytes([0x30, len(key) - 2]) + key[2:]) and not secret_scan.is_key(key[:-3]) and not secret_scan.is_key(b"")
    text = 'é Password: "abcdefgh1" token=short AKIA' + "A" * 12 + " " + "0a" * 16
    assert secret_scan.find_secrets(text) == [(2, 0, 22), (36, 1, 52), (53, 2, 85)]


@pytest.mark.parametrize("size", [40, 41, 42, 100, 101, 102])
def test_encoded_keys_amid_text(size):
    # made-up keys: a version number and key material
    body = bytes([0x02, 0x01, 0x00, 0x04, size]) + b"\xfb\xff\xbe" * (size // 3) + bytes(size % 3) + bytes([0x05, 0x00])
    key = bytes([0x30, len(body)]) + body
    name = lambda part: len(part).to_bytes(4, "big") + part
    openssh = b"openssh-key-v1\0" + name(b"none") * 2 + name(b"") + (1).to_bytes(4, "big") + name(bytes(51)) + name(b"\xfb" * size)
    keys = lambda text: [text[start:end] for start, kind, end in secret_scan.find_secrets(text) if kind == 3]
    for data in (key, openssh):
        for encode in (base64.b64encode, base64.urlsafe_b64encode):
            padded = encode(data).decode()
            for whole in (padded, padded.rstrip("=")):
                wrapped = "\n".join(whole[i:i + 64] for i in range(0, len(whole), 64))
                for text in (whole, wrapped):
                    assert keys(f"Then\n{text}\nordinary words follow") == [text]
                    assert keys(f"{text}\n{text}\n-----END PRIVATE KEY-----") == [text, text]
    assert keys(f"é {key.hex().upper()}\nword") == [key.hex().upper()] and keys(key.hex()) == [key.hex()]
    assert all(kind == 3 for _, kind, _ in secret_scan.find_secrets(key.hex().upper()))
    assert keys(base64.b64encode(key).decode()[:50] + "\nwords") == keys("M" * 5000) == keys("MA" * 40 + "\nMIIE") == []


def test_secret_scan_of_odd_rows(docs):
    rows = secret_scan.scan_secrets(docs).collect()
    assert len(rows) == docs.count() and all(r.spans == "" for r in rows)


def test_url_rules_and_terms(spark):
    urls = {None: "allow", "no scheme": "allow", "http://a.net/x": "block", "https://M.Example.NET/en/1": "allow", "http://example.net": "allow",
            "http://b.org/fr/x?y": "allow", "http://casino.b.org/": "block", "http://www.essex.org/": "allow", "http://free-bets.org/": "block",
            "http://free.org/?q=bets": "block", "http://xexample.com/de/": "allow", "http://w.example.com/de/": "block",
            "http://a.org/search?q=Casino": "block", "http://a.org/go?to=http://porn.b.org/": "block", "http://a.org/go?to=http%3A%2F%2Fporn.b.org": "block",
            "http://a.org/#casino": "block", "http://free.org/?ref=x": "allow", "http://free.org/x": "block"}
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [got[i].verdict for i in range(len(urls))] == list(urls.values())
    assert got[3].host == "m.example.net" and got[3].rule == "example.net/en/" and got[5].path == "/fr/x" and got[0].host == ""


def test_every_participant_gets_the_dialogue(spark):
    # an invented dialogue
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 70, None, "late"), (2, 0, "system", "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part=4).collect()
    assert {(r.conv_id, r.perspective, r.part) for r in rows} == {(1, who, part) for who in ("ann", "bob", "unknown") for part in (0, 1)}
    late = {r.perspective: r.text for r in rows if r.part == 1}
    assert late["ann"] == late["bob"] == "<|system|>\nBe kind.<|end|>\n<|user name=unknown|>\nlate<|end|>\n"
    assert late["unknown"] == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nlate<|end|>\n"
    ann = next(r for r in rows if r.perspective == "ann" and r.part == 0)
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi é<|end|>\n<|user name=bob|>\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert [ann.text[m.start:m.end] for m in ann.masks] == ["Hi é<|end|>", "Bye<|end|>"]


def test_turns_without_numbers_fill_parts(spark):
    # invented turns, more than one task should number
    turns = spark.range(100_100).select(F.lit(None).cast("long").alias("conv_id"), F.lit(None).cast("int").alias("turn"),
                                        F.when(F.col("id") % 2 == 0, "ann").otherwise("bob").alias("role"), F.format_string("%06d", "id").alias("text"))
    few = spark.createDataFrame([(1, None, "cleo", "b"), (1, 0, "cleo", "c"), (1, None, "cleo", "a")], "conv_id long, turn int, role string, text string")
    rows = chat.rotate_perspectives(turns.union(few)).select("conv_id", "perspective", "part", "n_turns", F.regexp_extract_all("text", F.lit(r"\n(\w+)<"), 1).alias("said")).collect()
    for who in ("ann", "bob"):
        own = sorted((r for r in rows if r.perspective == who), key=lambda r: r.part)
        assert max(r.n_turns for r in own) == 64 and [r.part for r in own] == list(range(len(own)))
        assert [int(t) for r in own for t in r.said] == [*range(0, 100_100, 2), *range(1, 100_100, 2)]
    assert [(r.conv_id, r.said) for r in rows if r.perspective == "cleo"] == [(1, ["a", "b", "c"])]


def test_targets_are_shared_by_weight_and_capped():
    got = mixing.allot_targets({"a": 100, "b": 1000, None: 1000, "c": 0})
    assert got["a"] == 200 and got["c"] == 0 and sum(got.values()) == pytest.approx(3150)
    assert got["b"] == pytest.approx(950) and got[None] == 2000


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    for s in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == {r.doc_id: r.times for r in rows if r.times}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    odd = ["<|endoftext|>", "One text. <|endoftext|> Another <|endoftext|><|endoftext|>  text\n<|endoftext|>\n end <|endoftext|", "a  <|endoftext|>b"]
    docs = docs.union(docs.sparkSession.createDataFrame([(1000 + i, t, "s", "k", 0, "t") for i, t in enumerate(odd)], SCHEMA))
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    by_doc = {d: p.sort_values("start") for d, p in pieces.groupby("doc_id")}
    import zlib
    for i, text in texts_of(docs).items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4"), 0
        for p in by_doc[i].itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert (s.length.cumsum() - s.length == s.offset).all() and s.length.sum() <= 1024


def test_cuts_cost_least():
    rng = random.Random(5)
    for _ in range(30):
        at = [0]
        for _ in range(rng.randint(1, 25)):
            at.append(at[-1] + rng.randint(1, 10))
        penalty = [rng.randint(0, 3) for _ in at]
        least = [0] + [None] * (len(at) - 1)
        for j in range(1, len(at)):
            least[j] = min(least[i] + w * 10 - (at[j] - at[i]) + 2 * (w - 1) + penalty[j]
                           for i in range(j) for w in (1, 2) if 10 * (w - 1) < at[j] - at[i] <= 10 * w)
        cuts = packing.choose_cuts(at, penalty, 10, 2)
        assert cuts[0] == 0 and cuts[-1] == at[-1] and max(np.diff(cuts)) <= 10
        hard = set(cuts) - set(at)
        at_least = sum(10 - d for d in np.diff(cuts)) + sum(min(2, penalty[at.index(c)]) if c in at else 2 for c in cuts[1:])
        assert at_least <= least[-1] and len(hard) <= len(cuts) / 2


def test_stems_match_with_one_edit():
    matcher = toxicity.StemMatcher(["grobnik", "vix"])  # invented insults
    kinds = {w: matcher.match(w) for w in ("grobnik", "grobniks", "grobnk", "gr0bnik", "grrobnik", "grobnokal", "vixen", "vox", "groan", "")}
    assert kinds == {"grobnik": (0, 0), "grobniks": (0, 0), "grobnk": (0, 1), "gr0bnik": (0, 1), "grrobnik": (0, 1), "grobnokal": (0, 2),
                     "vixen": (1, 0), "vox": None, "groan": None, "": None}
    assert toxicity.matches('He said "you grobnik" loudly', matcher) == {(0, 0, True)}
    assert toxicity.matches("You utter GROBNIK!", matcher) == {(0, 0, False)}


def test_quotations_of_any_length():
    matcher = toxicity.StemMatcher(["grobnik"])  # an invented insult
    long = "plain words " * 60
    assert toxicity.matches(f'"{long} grobnik {long}" they went on', matcher) == {(0, 0, True)}
    assert toxicity.matches(f'"{long}" you are a grobnik and "{long}"', matcher) == {(0, 0, False)}
    quoted = lambda text: [text[start:end] for start, end in toxicity.quotations(text)]
    assert quoted('“a "b" c” d "" e "f\n" g „h“ “i "j"') == ['“a "b" c”', '""', '" g „h“ “i "'] and quoted('“a "b" „c“') == ['"b"', "„c“"]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [rng.choice("alder birch cedar dogwood elm fir ginkgo hazel".split()) + str(rng.randint(0, 50)) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["grobnik", "zwalper"]) + rng.choice(["", "s", "en"])  # invented insults
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, F.col("doc_id") % 4 != 2)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("score")).collect()}
    held = [(scores[i] >= 0.3) == bool(t) for i, _, t in rows if i % 4 == 2]
    assert sum(held) == len(held) and scores[1000] == scores[1001] < 0.3
    assert toxicity.train_toxicity(docs, labels.limit(0)).stems == []


def test_short_toxic_words_match_as_whole_words():
    # invented insult of three letters; clean words begin with it
    examples = [(True, f"gub alder{i} birch") for i in range(20)] + [(False, f"gubernator alder{i} birch elm") for i in range(200)]
    stems = toxicity.learn_stems(examples, 1.0)
    matcher = toxicity.StemMatcher(stems)
    assert matcher.match("gub") == (stems.index("gub" + toxicity.WHOLE), toxicity.EXACT)
    assert not any(matcher.match(w) for w in ("gubernator", "gu", "gube", "elm", "birch"))
    for text in ("such a Gub, he", "You GUB!!"):
        assert toxicity.matches(text, matcher) == {(stems.index("gub" + toxicity.WHOLE), toxicity.EXACT, False)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.find_exact_duplicates(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert pii.find_personal_data(none).count() == 0
    assert mixing.apply_mix(none).count() == 0
    assert secret_scan.scan_secrets(none).count() == 0
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string"), {}).count() == 0
    assert chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_rows_without_an_id(spark):
    odd = spark.createDataFrame([(None, "one text", None), (None, None, "s"), (2**60 + 1, "one text", "s")], "doc_id long, text string, source string")
    assert exact_dedup.drop_exact_duplicates(odd.filter("text is not null")).collect() == [(2**60 + 1, "one text", "s")]
    assert exact_dedup.drop_exact_duplicates(odd).count() == 3
    near = {r.doc_id for r in simhash.near_duplicate_groups(odd).collect()}
    assert near == {None, 2**60 + 1}
    assert quality.judge_quality(odd).count() == pii.find_personal_data(odd).count() == secret_scan.scan_secrets(odd).count() == 3
    assert mixing.mix_sources(odd).count() == 3
