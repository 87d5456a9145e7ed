import random
from itertools import combinations

from tests.llm.rows import ODD, documents, prose, replaced
from tidemark.llm.decontamination import MASKS, contaminated


def test_some_seed_avoids_any_two_replaced_words():
    for gone in combinations(range(13), 2):
        assert any(not {start + k for k, c in enumerate(mask) if c == "#"} & set(gone)
                   for mask in MASKS for start in range(13 - len(mask) + 1)), gone


def test_finds_passages_with_replaced_words(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 9)), (3, None), (4, ""), (None, prose(4, 30)), (5, "too short"), (1, prose(1, 40))]
    passage = " ".join(items[0][1].split()[10:23])
    rows = [(10, prose(20, 100)), (11, f"{prose(21, 60)} {passage} {prose(22, 60)}"),
            (12, f"{prose(23, 5)} {replaced(passage, [3, 8])}"), (13, f"{prose(24, 50)} {items[1][1].upper()}"),
            (14, replaced(passage, [0, 2, 4, 6, 8, 10])), (15, items[0][1].replace(" ", ", ")), (15, items[0][1].replace(" ", ", ")), *ODD]
    benchmark = spark.createDataFrame([(*row, "extra") for row in items], "item_id long, text string, doc_id string")
    found = {(row.doc_id, row.item_id): row.share for row in contaminated(documents(spark, rows), benchmark).collect()}
    assert found.keys() == {(11, 1), (12, 1), (13, 2), (15, 1)}
    assert found[11, 1] == 1 and abs(found[12, 1] - 11 / 13) < 1e-9


def best_share(text, item):
    """The largest share of equal words in any run of 13, over all ways to lay the item on the text."""
    text, item = text.lower().replace(".", "").split(), item.lower().replace(".", "").split()
    best = 0
    for shift in range(-len(item) + 1, len(text)):
        same = [0 <= shift + k < len(text) and text[shift + k] == word for k, word in enumerate(item)]
        best = max([best, *(sum(same[k:k + 13]) for k in range(-12, len(item)) if k >= 0 or len(item) > 13)])
    return best / min(len(item), 13)


def test_short_items_are_found_with_every_allowed_replacement(spark):
    items = [(n, prose(n, n)) for n in range(4, 14)]
    rows = []
    for n, item in items:
        allowed = n - -(-n * 8 // 10)
        rows += [(n, gone, f"{prose(90, 20)} {replaced(item, gone)} {prose(91, 20)}") for k in range(allowed + 2) for gone in combinations(range(n), k)]
    found = contaminated(documents(spark, [(k, text) for k, (_, _, text) in enumerate(rows)]), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(k, n) for k, (n, gone, _) in enumerate(rows) if n >= 5 and len(gone) <= n - -(-n * 8 // 10)}
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected


def test_equals_a_comparison_of_all_passages(spark):
    draw = random.Random(5)
    items = [(k, prose(k, draw.choice([6, 9, 12, 15, 30, 60]))) for k in range(30)]
    rows = []
    for k in range(150):
        words = draw.choice(items)[1].split()
        start = draw.randrange(len(words))
        part = [word if draw.random() < 0.9 else "other" for word in words[start:start + draw.randrange(5, 40)]]
        rows.append((k, f"{prose(100 + k, draw.randrange(20))} {' '.join(part)} {prose(300 + k, draw.randrange(20))}"))
    found = contaminated(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    shares = {(doc_id, item_id): best_share(text, item) for doc_id, text in rows for item_id, item in items}
    expected = {pair: share for pair, share in shares.items() if 100 * share >= 80}
    assert 20 < len(expected) < 150
    assert {(row.doc_id, row.item_id): round(row.share, 6) for row in found} == {pair: round(share, 6) for pair, share in expected.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(documents(spark, ODD), none).collect() == []
    assert contaminated(documents(spark, []), none).collect() == []
