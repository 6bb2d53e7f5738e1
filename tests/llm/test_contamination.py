import random
from collections import defaultdict
from itertools import combinations

from cartwheel.llm import contamination as c

draw = random.Random(3)


def _text(n):
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def test_passages_are_found_with_changed_words(spark):
    items = [_text(n) for n in (9, 20, 38, 60)]
    docs, expected = [], {}
    for k in range(60):
        words = _text(draw.randrange(5, 400))
        if k % 2:
            item = list(items[k % 4])
            for at in range(4, len(item), 9):  # every ninth word is another one
                item[at] = "changed"
            place = draw.randrange(len(words))
            words[place:place] = item
            expected[k] = [k % 4]
        docs.append((k, (" \n" if k % 3 else "  ").join(words).upper(), 0, "x"))
    docs += [(100, None, 0, ""), (101, "", 0, ""), (None, " ".join(items[2]), 0, ""), (102, " ".join(items[1] + ["new"] + items[3][:20]), 0, ""), (5, docs[5][1], 1, "")]
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)] + [(7, None), (8, "short"), (2, " ".join(items[2]))]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int, id string")
    found = c.contaminated(table, spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {r.id: r["items"] for r in found.collect()} == expected | {None: [2], 102: [1]}
    clean = c.clean_documents(table, spark.createDataFrame(benchmark, "item_id long, text string"))
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == [*range(0, 60, 2), 100, 101]
    assert c.contaminated(table.limit(0), table.select("item_id", "text").limit(0)).count() == 0


def _found(spark, texts, items):
    docs, benchmark = ([(i, " ".join(words)) for i, words in enumerate(x)] for x in (texts, items))
    found = c.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    return {r.id: r["items"] for r in found.collect()}


def test_any_quarter_of_the_words_may_be_changed(spark):
    items = [_text(n) for n in range(8, 28)]
    texts, expected = [], {}
    for k, item in enumerate(items * 20):
        words, n = list(item), len(item)
        # Evenly spread changes leave the shortest runs.
        changed = range(2, n, 3) if k < len(items) else draw.sample(range(n), n // 4)
        for at in list(changed)[: n // 4]:
            words[at] = "changed"
        expected[len(texts)] = [k % len(items)]
        texts.append(_text(9) + words + _text(9))
    assert _found(spark, texts, items) == expected


def test_a_repeated_part_counts_once(spark):
    item = _text(40)
    repeated = (item[:10] + _text(5)) * 4
    split = item[:20] + ["inserted"] + item[20:36]
    assert _found(spark, [repeated, split], [item]) == {1: [0]}


def test_short_passages_match_word_for_word(spark):
    items = [_text(n) for n in range(1, 8)]
    whole = [_text(3) + item + _text(3) for item in items]
    changed = [_text(3) + item[:-1] + ["changed"] + _text(3) for item in items]
    assert _found(spark, whole + changed + items, items) == {i: [i % 7] for i in [*range(7), *range(14, 21)]}


def test_masks_meet_unchanged_words():
    for n in range(8, 20):
        places = [{at + p for p in mask} for mask in c.MASKS for at in range(n - mask[-1])]
        assert all(any(place.isdisjoint(changed) for place in places) for changed in combinations(range(n), n // 4))
    assert all(len(mask) <= mask[-1] for mask in c.MASKS)  # each ignores a word


def _items_in(text, items):
    """The passages in a text, by comparing all their words at every place."""
    found = []
    for number, item in enumerate(items):
        best, firm = 0, set()
        for begin in range(1 - len(item), len(text)):
            equal = [(i, text[begin + i] == w) for i, w in enumerate(item) if 0 <= begin + i < len(text)]
            places = {i for i, same in equal if same}
            best = max(best, len(places))
            if any(sum(same for _, same in equal[k : k + 8]) >= 6 for k in range(len(equal))):
                firm |= places
        if max(best, len(firm)) >= 0.75 * len(item):
            found.append(number)
    return found


def test_same_as_comparing_every_place(spark):
    some = [f"w{i}" for i in range(40)]  # few words, so that texts share many by chance
    items = [draw.choices(some, k=n) for n in (8, 9, 11, 15, 22, 35, 50)]
    texts = [draw.choices(some, k=draw.randrange(0, 60)) for _ in range(150)]
    for text in texts[:120]:
        item = list(draw.choice(items))
        for at in draw.sample(range(len(item)), draw.randrange(0, len(item) // 3 + 1)):
            item[at : at + 1] = draw.choice([["other"], ["other"], [], ["two", "words"]])
        text[5:5] = item[draw.randrange(3) :]
    expected = defaultdict(list, {i: found for i, text in enumerate(texts) if (found := _items_in(text, items))})
    assert 20 < len(expected) < 120
    assert _found(spark, texts, items) == expected


def test_a_very_long_text(spark):
    item = _text(30)
    assert _found(spark, [_text(150_000) + item, ["x" * 1_000_000], _text(10)], [item]) == {0: [0]}
