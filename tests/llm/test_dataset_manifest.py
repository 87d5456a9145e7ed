import zlib
from hashlib import sha256

import pytest

from tidemark.llm.dataset_manifest import document_manifest, height_of, label_of, manifest, place_of, proven

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, position string, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, from the leaves to the only node left."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][k:k + 16]) for k in range(0, len(found[-1]), 16)])
    return found


def beside(tree, k):
    """The siblings of a leaf and of all nodes above it."""
    parts = []
    for nodes in tree[:-1]:
        run = k - k % 16
        parts += [(nodes[run:k], nodes[k + 1:run + 16])]
        k //= 16
    return parts


def leaf(row, text):
    fields = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    order = lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row, row["text"]))
    trees = {name: levels([leaf(row, row["text"]) for row in sorted(groups[name], key=order)]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = []
    for g, name in enumerate(names):
        for k, row in enumerate(sorted(groups[name], key=order)):
            doc_id, text = row["doc_id"], row["text"]
            changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
            copy = leaf(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in text) if changed and text else text)
            parts = beside(trees[name], k) + beside(top, g)
            root = copy
            for left, right in parts:
                root = h(*left, root, *right)
            proof = h(*(x for left, right in parts for x in left + right))
            found.append((doc_id, leaf(row, text), trees[name][-1][0], top[-1][0], proof, root, root == top[-1][0]))
    return found


def write(spark, folder, rows):
    table = [(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "a", "b", "c") for r in rows]
    spark.createDataFrame(table, SCHEMA).write.parquet(folder + "/documents.parquet")


def row(doc_id, source, text="Some Text", lang="en", n_chars=9):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source, "n_chars": n_chars}


@pytest.mark.parametrize("rows", [
    [row(3, "one")],
    [row(k, "one", f"Text {k}") for k in range(17)],
    # a group over several blocks, 20 small ones, NULLs, other scripts, a repeated row, one id twice
    [row(3 * k, "large", f"Text {k}") for k in range(9000)] + [row(k, f"s{k % 20}", "é 漢字 A") for k in range(300)]
    + [row(1, None, None, None, None), row(None, None, "", "", 0), row(2, "", "X" * 50_000), row(7, "ü"), row(7, "ü"), row(7, "ü", "Other")],
])
def test_equals_trees_built_level_by_level(spark, scratch, rows):
    write(spark, scratch, rows)
    found = document_manifest(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark, scratch):
    write(spark, scratch, [])
    assert document_manifest(spark, scratch).collect() == []


def test_further_columns_stay_with_the_leaves(spark):
    leaves = spark.createDataFrame([("a", k, h(str(k)), f"file {k}") for k in range(3)], "group string, key long, digest string, file string")
    found = proven(manifest(leaves)).collect()
    assert {row.file for row in found} == {"file 0", "file 1", "file 2"}
    assert all(row.folded_root == row.root for row in found)


def test_parents_come_after_their_children():
    for level in range(3):
        for index in (0, 1, 15, 16, 255, 70_000):
            assert place_of(label_of(level, index)) == (level, index)
            assert label_of(level, index) < label_of(level + 1, index // 16)
    assert [height_of(n) for n in (1, 2, 16, 17, 4096, 10**9)] == [0, 1, 1, 2, 3, 3]
