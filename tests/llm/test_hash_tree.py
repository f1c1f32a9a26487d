"""Dataset manifests against a plain version that builds the tree row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakekit.llm import hash_tree


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and for each its siblings from the bottom up."""
    proofs, spans, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        above, wider = [], []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for i in range(len(run)):
                for leaf in spans[start + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(sha("".join(run)))
            wider.append([leaf for s in spans[start : start + 16] for leaf in s])
        level, spans = above, wider
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {None: 3, "é": 300, "b": 1, "Z": 33, "": 2}, {f"s{i:02}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(i * 7 % size if i else None, source, f"text {i // 2}") for source, size in sizes.items() for i in range(size)]
    given = spark.createDataFrame(rows, "doc_id long, source string, root string")
    leaves = given.withColumn("leaf", hash_tree.digest(F.col("doc_id"), F.col("source"), F.col("root")))
    proved = hash_tree.manifest(leaves)
    assert proved.columns == ["doc_id", "source", "leaf", "subroot", "root", "path"]
    got = sorted((r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in proved.collect())

    def dash(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault((source is not None, (source or "").encode()), []).append((doc_id is not None, doc_id or 0, sha(dash(doc_id) + dash(source) + dash(text))))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(members)]) for g, members in groups.items()}
    root, upper = plain_tree([trees[g][0] for g in sorted(trees)])
    want = [(*g, *member, trees[g][0], root, trees[g][1][i] + upper[k]) for k, g in enumerate(sorted(trees)) for i, member in enumerate(sorted(groups[g]))]
    assert got == want


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"))
    proved = hash_tree.manifest(rows.withColumn("leaf", hash_tree.digest(F.col("doc_id"))))
    received = hash_tree.digest(F.when(F.col("doc_id") == 5, 6).otherwise(F.col("doc_id")))
    bad = proved.filter(hash_tree.folded(received, F.col("path")) != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [5]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert hash_tree.manifest(rows).count() == 0
