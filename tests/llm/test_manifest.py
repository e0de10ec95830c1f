"""The Merkle manifest against a recursive version in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from footfall.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, hash string, place long"


def leaf(row: dict) -> str:
    parts = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return sha256("".join("-" if p is None else f"{len(p.encode())}:{p}" for p in parts).encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the hashes before and after its own on every level."""
    ways, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for way, i in zip(ways, at):
            a = i // 3 * 3
            way.append(("".join(leaves[a:i]), "".join(leaves[i + 1:a + 3])))
        leaves = [sha256("".join(leaves[i:i + 3]).encode()).hexdigest() for i in range(0, len(leaves), 3)]
        at = [i // 3 for i in at]
    return leaves[0], ways


def expected(rows: list[dict], received) -> list[tuple]:
    groups = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for g in groups:
        own = sorted((r for r in rows if r["source"] == g), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[g] = own, *climb([leaf(r) for r in own])
    root, above = climb([trees[g][1] for g in groups])
    out = []
    for g, higher in zip(groups, above):
        own, subroot, ways = trees[g]
        for r, way in zip(own, ways):
            node = leaf(r | {"text": received(r)})
            for before, after in way + higher:
                node = sha256((before + node + after).encode()).hexdigest()
            proof = sha256("".join(b + a for b, a in way + higher).encode()).hexdigest()
            out.append((r["doc_id"], leaf(r), subroot, root, proof, node, node == root))
    return out


def check(spark, rows: list[dict]) -> None:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    docs = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA).repartition(4)
    odd = F.col("doc_id") % 2 == 1
    got = manifest.prove(docs, "doc_id", "source", FIELDS, {
        "text": F.when(odd, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))})
    want = expected(rows, lambda r: r["text"].replace("\n", "") if (r["doc_id"] or 0) % 2 and r["text"] else r["text"])
    key = lambda r: (r[0] is not None, r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)


def row(i, source, text="a\nb", lang="xx") -> dict:
    return dict(doc_id=i, source=source, lang=lang, n_chars=None if text is None else len(text), text=text)


def test_odd_rows(spark):
    rows = [row(1, None), row(2, None, None), row(3, "", ""), row(4, "é", "né\n", None), row(5, "z", "x" * 5000),
            row(None, "z"), row(None, "z", "other"), row(7, "z"), row(7, "z"), row(8, "Z", "\n"), row(9, "/"), row(10, "=")]
    check(spark, rows)


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 4}, {"a": 1, "b": 1}])
def test_small_trees(spark, sizes):
    check(spark, [row(i, s) for s, n in sizes.items() for i in range(n)])


def test_group_of_several_blocks(spark):
    rows = [row(i, "hot", f"text\n{i}") for i in range(2 * manifest.BLOCK + 5)]
    check(spark, rows + [row(90_000 + i, f"s{i}") for i in range(11)])


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    got = manifest.prove(docs, "doc_id", "source", FIELDS)
    assert got.collect() == [] and got.columns[0] == "doc_id"
