"""The Merkle manifest against a plain tree built in memory."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricelake.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes, fanout):
    """Root, and for each node its steps (siblings left, siblings right)."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for start in runs:
            for slot, members in enumerate(owners[start : start + fanout]):
                for i in members:
                    proofs[i].append(("".join(nodes[start : start + slot]), "".join(nodes[start + slot + 1 : start + fanout])))
        owners = [sum(owners[s : s + fanout], []) for s in runs]
        nodes = [h(*nodes[s : s + fanout]) for s in runs]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda g: b"" if g is None else b"+" + g.encode())
    trees = {g: tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in groups[g]], fanout) for g in langs}
    root, tops = tree([trees[g][0] for g in langs], fanout)
    out = {}
    for g, top in zip(langs, tops, strict=True):
        for r, steps in zip(groups[g], trees[g][1], strict=True):
            changed = r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
            node = leaf(r[0], r[3], r[2], None if r[4] is None else r[4] + changed, r[1])
            for left, right in steps + top:
                node = h(left, node, right)
            siblings = [part for step in steps + top for part in step]
            out[r[0]] = (leaf(r[0], r[3], r[2], r[4], r[1]), trees[g][0], root, h(*siblings), node, not changed)
    return out


def leaves(spark, rows):
    """Leaves of made-up documents; about one in seven is received with another length."""
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in merkle.FIELDS]
    return docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), merkle.row_digest(*map(F.col, merkle.FIELDS)).alias("leaf"), F.when(chosen & F.col("n_chars").isNotNull(), merkle.row_digest(*changed)).alias("received"))


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 9), (2, 4096)])
def test_manifest_equals_a_tree_in_memory(spark, fanout, block):
    rows = [(i * 3 - 20, "é" * (i % 5) if i % 11 else None, ["en", "de", None, "", "Zü"][min(i % 9, 4)], None if i % 4 == 0 else "web", None if i % 13 == 0 else i, "x") for i in range(90)]
    rows.append((9_999, "alone", "zz", "web", 5, "x"))
    got = {r[0]: tuple(r[1:]) for r in merkle.checked(leaves(spark, rows), fanout, block).collect()}
    assert got == expected(rows, fanout)
    assert not all(r[-1] for r in got.values())


def test_no_documents_and_one_document(spark):
    assert merkle.checked(leaves(spark, [])).collect() == []
    (only,) = merkle.checked(leaves(spark, [(1, None, None, None, None, None)])).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == h()


def test_repeated_rows_and_null_ids_have_places(spark):
    rows = [(None, "a", "en", "s", 1, None)] * 2 + [(4, "b", "en", "s", 1, None)] * 3
    got = merkle.checked(leaves(spark, rows)).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1


def test_document_leaves_are_those_of_the_manifest(spark):
    docs = spark.createDataFrame([(1, "a", "en", None, 1, "x")], DOCS)
    assert [tuple(r) for r in merkle.document_leaves(docs).collect()] == [(1, "en", leaf(1, None, "en", 1, "a"))]
