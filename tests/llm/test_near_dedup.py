import random
import re

import pytest

from tests.llm.rows import ODD, documents, prose, replaced
from tidemark.llm.near_dedup import Similarity, near_duplicates


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, like):
    """All pairs compared; ids of a pair's larger component take the smaller one's."""
    sets = [(doc_id, shingles(text, like.words)) for doc_id, text in rows if doc_id is not None]
    root = {doc_id: doc_id for doc_id, _ in sets}
    for k, (a, left) in enumerate(sets):
        for b, right in sets[:k]:
            if left and right and 100 * len(left & right) >= like.percent * len(left | right) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {x: low if y == high else y for x, y in root.items()}
    return root, dict(sets)


@pytest.mark.parametrize("like", [Similarity(), Similarity(words=3, percent=85)])
def test_same_components_as_all_pairs(spark, like):
    draw, rows = random.Random(5), []
    for group in range(12):
        text = prose(group, 150)
        for copy in range(8):
            rows.append((1000 + 100 * group + copy, text.upper() if copy == 1 else text))
            text = replaced(text, draw.sample(range(150), copy % 4))  # a chain: its ends are less alike than neighbours
    rows += [(3000, "two words"), (3001, "Two  words"), (3002, "two word"), *ODD]
    draw.shuffle(rows)
    root, sets = components(rows, like)
    found = near_duplicates(documents(spark, rows), like).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_signature_bounds_rise_with_the_values_read():
    like = Similarity()
    bounds = like.least_matches()
    assert bounds[-1][0] == like.bands * like.rows
    assert all(a[1] < b[1] and b[1] < b[0] * like.percent / 100 for a, b in zip(bounds, bounds[1:]))
