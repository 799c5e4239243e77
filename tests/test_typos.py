"""Search with misspelled words against an edit-distance search over all names."""

import random


from reelrank.operators import discovery as dv
from reelrank.plans import discovery
from reelrank.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(searches, names, k=20):
    """(seq, rank, hit_id, errors) for (seq, type, words) and (type, id, words)."""
    known, hits = {}, []

    def errors(q, words):
        allowed = 0 if len(q) <= 3 else 1 if len(q) <= 7 else 2
        near = [known.setdefault((q, w), distance(q, w) if abs(len(q) - len(w)) <= allowed else 9) for w in words]
        return min([e for e in near if e <= allowed], default=None)

    for seq, kind, query in searches:
        found = []
        for other, hit, words in names:
            if other == kind and words and None not in (edits := [errors(q, words) for q in query]):
                order = 0 if sum(edits) or words == query else 1 if words[:len(query)] == query else 2
                found.append((sum(edits), order, hit))
        hits += [(seq, rank, hit, e) for rank, (e, _, hit) in enumerate(sorted(found)[:k], 1)]
    return sorted(hits)


def edited(rng, word):
    for _ in range(rng.randint(0, 3)):
        at, kind = rng.randint(0, len(word)), rng.randint(0, 2)
        word = word[:at] + rng.choice(["", "x", "é", "😀"][kind:]) + word[at + (kind < 2):]
    return word


def test_made_up_words(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["a", "b", "é", "ko", "tan", "😀"]) for _ in range(rng.randint(1, 9)))
    names = [("movie", i, [word() for _ in range(rng.randint(1, 3))]) for i in range(150)]
    names += [("movie", 1000, ["godfather", "the"]), ("person", 1, ["long" * 75]), ("movie", 1001, ["same", "same"])]
    searches = [(s, kind, [w for w in (edited(rng, w) for w in rng.sample(words, rng.randint(1, len(words)))) if w])
                for s, (kind, _, words) in enumerate(rng.choices(names, k=300))]
    searches += [(900, "movie", ["godfahter"]), (901, "person", ["long" * 70 + "lon" + "long" * 4]), (902, "movie", ["sane", "same"])]
    searches = [s for s in searches if s[2]]
    log = spark.createDataFrame([(s, k, " ".join(q).upper() + " ", "search") for s, k, q in searches], "seq long, search_type string, query string, op string")
    got = dv.search_with_typos(log, spark.createDataFrame(names, "search_type string, id long, words array<string>"))
    assert sorted(map(tuple, got.collect())) == expected(searches, names)


def test_logged_searches(spark, sf_tiny):
    names = dv.search_names(discovery.catalog_detail_rows(spark, sf_tiny), read_table(spark, sf_tiny, "people")).collect()
    log = read_table(spark, sf_tiny, "search_log").filter("op = 'search'").select("seq", "search_type", dv.words("query").alias("w")).collect()
    got = discovery.search_with_typos(spark, sf_tiny)
    assert got.columns == ["seq", "rank", "hit_id", "errors"]
    assert sorted(map(tuple, got.collect())) == expected([tuple(r) for r in log if r.w], [tuple(r) for r in names])


def test_misspelled_common_words_meet_few_names(spark):
    names = spark.createDataFrame([("movie", 100 * a + b, [f"first{a:02}", f"second{b:02}"]) for a in range(30) for b in range(30)],
                                  "search_type string, id long, words array<string>")
    queries = spark.createDataFrame([("movie", ["first07x", "second11"]), ("movie", ["second30", "first30"])], "search_type string, qwords array<string>")
    found = dv.similar_names_to_check(queries, names)
    near = sum(distance("first07x", f"first{a:02}") <= 2 for a in range(30)) * sum(distance("second11", f"second{b:02}") <= 2 for b in range(30))
    assert found.filter("qwords[0] = 'first07x'").count() == near
    exact = dv.search_with_typos(spark.createDataFrame([(1, "movie", "search", "second11 first07")], "seq long, search_type string, op string, query string"), names)
    assert exact.orderBy("rank").first()[2:] == (711, 0)
