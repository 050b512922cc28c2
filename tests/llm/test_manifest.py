"""The dataset manifest against trees built by plain hashing."""

from __future__ import annotations

import hashlib
import zlib
from functools import partial

import pytest

from enrichkit.llm import manifest, queries


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the nodes, and each node's neighbours from the bottom up, all by hashing anew."""
    ways, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for slot, below in enumerate(members[at:at + 16]):
                for k in below:
                    ways[k] += run[:slot] + run[slot + 1:]
            parents.append(digest(*run))
            above.append([k for below in members[at:at + 16] for k in below])
        nodes, members = parents, above
    return nodes[0], ways


def expected(rows: list[tuple]) -> dict:
    """doc_id -> (leaf, subroot, root, proof) for (doc_id, text, lang, source, n_chars)."""
    sources = sorted({row[3] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for source in sources:
        docs = sorted((row for row in rows if row[3] == source), key=lambda row: row[0])
        leaves = [leaf_of(row[0], row[3], row[2], row[4], row[1]) for row in docs]
        trees.append((docs, leaves, *climb(leaves)))
    root, upper = climb([tree[2] for tree in trees])
    return {doc[0]: (leaf, subroot, root, digest(*way, *upper[k]))
            for k, (docs, leaves, subroot, ways) in enumerate(trees) for doc, leaf, way in zip(docs, leaves, ways)}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("most_levels", [3, 1])
def test_trees_of_many_sizes(spark, scratch_dir, monkeypatch, most_levels):
    """With one level at a time, the trees take several rounds."""
    monkeypatch.setattr(manifest, "prove_rows", partial(manifest.prove_rows, most_levels=most_levels))
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 257, "c": 2, "hot": 700}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            n = len(rows)
            rows.append((n * 7919 % 100_003, None if n % 50 == 0 else f"Text {n} É", None if n % 9 == 0 else "en", source, n or None))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.document_proofs(spark, scratch_dir).collect()
    wanted = expected(rows)
    assert len(found) == len(rows) == len(wanted)
    texts = {row[0]: row[1] for row in rows}
    for row in found:
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == wanted[row.doc_id]
        changed = zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and texts[row.doc_id] is not None
        assert row.verified is not changed and row.verified == (row.folded_root == row.root)


def test_folding_equals_a_rebuilt_tree():
    leaves = [digest(str(n)).encode() for n in range(300)]
    levels, top = manifest.build_block(leaves, len(leaves))
    for k in (0, 15, 16, 255, 299):
        found, other = digest("other").encode(), leaves.copy()
        other[k] = found
        for slot in manifest.way_up(levels, k):
            found = slot.fold(found)
        assert found == manifest.build_block(other, len(other))[1] != top


def test_repeated_rows_clashing_names_and_no_rows(spark):
    rows = [(1, "a", "x" * 64, "x" * 64, "kept", 5)] * 2 + [(None, None, "y" * 64, "z" * 64, "kept", 6)]
    df = spark.createDataFrame(rows, "id long, source string, leaf string, found string, ROOT string, _node long")
    proved = manifest.prove_rows(df, "source", "id").collect()
    assert len(proved) == 3 and {row.verified for row in proved if row.id} == {True}
    assert [row._node for row in proved if row.id is None] == [6] and "kept" not in proved[0]
    assert manifest.prove_rows(df.limit(0), "source", "id").count() == 0
    alone = manifest.prove_rows(df.where("id IS NULL"), "source", "id").first()
    assert alone.root == "y" * 64 and alone.proof_sha256 == digest() and not alone.verified
