import random
import re

from cartwheel.llm import graphs, near_duplicates

draw = random.Random(11)


def _corpus():
    """Made-up texts: unrelated ones, exact and near copies, chains of edits, shared passages, odd rows."""
    passage = [f"p{i}" for i in range(60)]
    docs = []
    for _ in range(60):
        base = [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(20, 200))]
        docs.append(base)
        for _ in range(draw.randrange(6)):
            base = list(base)
            for _ in range(draw.randrange(5)):
                base[draw.randrange(len(base))] = f"n{draw.randrange(10**6)}"
            docs.append(base)
        docs.append(passage + [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(10, 60))])
    texts = [" ".join(d) for d in docs] + [None, "", "one two", "One\tTWO ", "one two three", "a b c d e", "\n\n", texts_upper(docs[3])]
    draw.shuffle(texts)
    return texts


def texts_upper(words):
    return "  ".join(words).upper()


def _sets(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(texts):
    sets = [_sets(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_groups_match_all_pairs(spark):
    texts = _corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (2, texts[2], "x", 1)], "doc_id long, text string, id string, n int")
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    expected = _expected(texts)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == expected[r.doc_id]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, e in expected.items() if e[2]} | {None}


def test_links_between_texts_without_a_common_signature_key(spark):
    """Made-up pairs at exactly 75 %, whose min-hashes happen to differ in three or more of every chunk."""
    docs = []
    for seed in (1610, 1994, 2113, 3937):
        drawn = random.Random(seed)
        words = [f"w{drawn.randrange(10**6)}" for _ in range(84)]
        docs += [(2 * seed, " ".join(words[:74])), (2 * seed + 1, " ".join(words[:64] + words[74:]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in docs}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 100L, 200L")).union(spark.sql("SELECT 7L, 7L"))
    found = {r.node: r.component for r in graphs.components(links).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {100: 100, 200: 100}


def test_few_keys_find_nearly_all_similar_texts(spark):
    # 60 shingles in common and 10 of each one's own: 75 % similar.
    texts = [(k, side, " ".join([f"w{k}x{n}" for n in range(64)] + [f"{side}{k}x{n}" for n in range(10)])) for k in range(2000) for side in "ab"]
    signed = spark.createDataFrame(texts, "pair int, side string, text string").select("pair", near_duplicates.signature("text")["keys"].alias("keys"))
    keys = {}
    for row in signed.collect():
        assert len(row.keys) <= 32
        keys.setdefault(row.pair, []).append(set(row.keys))
    assert sum(bool(a & b) for a, b in keys.values()) >= 1990
