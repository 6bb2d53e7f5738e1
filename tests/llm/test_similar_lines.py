import random

from cartwheel.llm import similar_lines

draw = random.Random(5)


def _corpus():
    """Made-up lines: common words, rare words, near copies, odd rows."""
    lines = []
    for _ in range(150):
        line = [draw.choice(["the", "of", "and", "to", f"w{draw.randrange(300)}", f"r{draw.randrange(10**6)}"]) for _ in range(draw.randrange(1, 40))]
        lines.append(line)
        for _ in range(draw.randrange(3)):
            line = list(line)
            for _ in range(draw.randrange(4)):
                line[draw.randrange(len(line))] = f"n{draw.randrange(10**6)}"
            draw.shuffle(line)
            lines.append(line)
    draw.shuffle(lines)
    texts = []
    while lines:
        n = draw.randrange(1, 9)
        texts.append("\n".join(" ".join(x) for x in lines[:n]))
        lines = lines[n:]
    return [*texts, None, "", "\n \n", texts[3].upper(), "a b\r\n\na  b", "Zz yy xx"]


def _expected(texts):
    seen, removed = [], {}
    for i, text in enumerate(texts):
        removed[i] = []
        for k, line in enumerate((text or "").split("\n")):
            words = frozenset(line.lower().split())
            if words:
                if any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                    removed[i].append(k)
                seen.append(words)
    return removed


def test_removed_lines_match_all_pairs(spark):
    texts = _corpus()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(4, texts[4], 2, "x")], "doc_id long, text string, line int, id string")
    expected = _expected(texts)
    found = {r.id: r.removed for r in similar_lines.similar_lines(docs).collect()}
    assert found == {i: r for i, r in expected.items() if r}
    left = similar_lines.remove_similar_lines(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    for i, text in enumerate(texts):
        lines = [x for k, x in enumerate((text or "").split("\n")) if k not in expected[i]]
        assert kept.get(i, "gone") == (None if text is None else "\n".join(lines) if any(map(str.split, lines)) or not expected[i] else "gone")


def test_no_documents(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert similar_lines.similar_lines(docs).count() == 0
    assert similar_lines.remove_similar_lines(docs).count() == 1
    assert similar_lines.remove_similar_lines(docs.limit(0)).count() == 0


def test_sketches_differ(spark):
    line = spark.createDataFrame([(list(range(100, 130)),)], "prefix array<bigint>")
    lowest = line.select(*[similar_lines._lowest_hash("prefix", seed) for seed in range(2 * similar_lines.SKETCHES)]).first()
    assert len(set(lowest)) == 2 * similar_lines.SKETCHES
