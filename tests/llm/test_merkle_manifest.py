"""The manifest against a plain recursion over the same documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from feedlens.llm.merkle_manifest import build_manifest, folded_root, leaf_digest, proof_text

DOCS = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root of a list of digests, and for each of them all siblings on the way there."""
    if len(leaves) == 1:
        return leaves[0], [""]
    groups = [leaves[n : n + 16] for n in range(0, len(leaves), 16)]
    root, above = tree([digest(*g) for g in groups])
    return root, ["".join(g[:n] + g[n + 1 :]) + above[k] for k, g in enumerate(groups) for n in range(len(g))]


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def test_manifest_equals_plain_recursion(spark):
    rows = [(n, ("big", "big", "é", None)[n % 4], "en", n, f"text {n} ü") for n in range(1200)]
    rows += [(5000, "lone", None, None, None), (None, "", "de", 3, ""), (7, "big", "en", 1, "a"), (7, "big", "en", 1, "a")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'own' AS rank", "'own' AS tree", "doc_id % 5 = 0 AS `a b`")
    changed = leaf_digest({"text": F.when(F.col("a b"), F.concat("text", F.lit("!"))).otherwise(F.col("text"))})
    manifest = build_manifest(docs.withColumn("now", changed), keep=["now"])
    found = manifest.select("source", "rank", "doc_id", "leaf", "subroot", "root", proof_text("proof"), folded_root("now", "proof")).collect()

    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0], leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([h for _, h in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    assert len(found) == len(rows) and {r["root"] for r in found} == {root}
    for r in found:
        subroot, proofs = trees[r["source"]]
        assert (r["subroot"], r[6]) == (subroot, proofs[r["rank"]] + above[order.index(r["source"])])
        altered = r["doc_id"] is not None and r["doc_id"] % 5 == 0 and r["source"] != "lone"
        assert (r[7] == root) != altered
    assert build_manifest(docs.limit(0)).count() == 0
    assert build_manifest(docs.where("doc_id = 5000")).select(F.size("proof"), F.col("leaf") == F.col("root")).first() == (0, True)
