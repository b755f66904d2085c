"""The Merkle manifest of small tables, compared with a tree built in plain Python. All rows are made up."""

import hashlib
from collections import defaultdict

import pytest

from quotaline.llm import merkle_manifest
from quotaline.llm.merkle_manifest import folded, leaf, manifest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _expected(rows):
    groups = defaultdict(dict)
    for row in rows:
        if row[0] is not None:
            found = groups[row[1]]
            found[row[0]] = min(_leaf(row), found.get(row[0], "~"))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: _top([groups[g][i] for i in sorted(groups[g])]) for g in order}
    root = _top([tops[g] for g in order])
    return {(i, g, node, tops[g], root) for g in groups for i, node in groups[g].items()}


def _rows(count):
    """Ids that are dense, far apart and negative; groups of very different sizes, one without a name."""
    names = ["en", "en", "en", "", None, "é", "zz"]
    return [(i if i % 3 else (i - count // 2) * 2**40, names[i % 7] if i % 50 else "rare", f"text {i}") for i in range(count)]


@pytest.mark.parametrize("slot_bits", [1, 3, 10])
@pytest.mark.parametrize("count", [1, 2, 7, 300])
def test_tree_and_proofs(spark, monkeypatch, slot_bits, count):
    monkeypatch.setattr(merkle_manifest, "SLOT_BITS", slot_bits)
    rows = _rows(count)
    found = manifest(spark.createDataFrame(rows, "doc_id long, lang string, text string"), ["doc_id", "lang", "text"])
    result = found.withColumn("again", folded(found["leaf"], found["proof"])).collect()
    assert len(result) == count and {tuple(r)[:5] for r in result} == _expected(rows)
    assert all(r.again == r.root for r in result)


def test_a_changed_value_changes_the_root_of_its_proof(spark):
    docs = spark.createDataFrame(_rows(20), "doc_id long, lang string, text string")
    columns = ["doc_id", "lang", "text"]
    other = docs.selectExpr("doc_id as id", "doc_id", "lang", "text || '.' as text").select("id", leaf(columns).alias("changed"))
    found = manifest(docs, columns).join(other, "id")
    assert not any(r[0] == r[1] for r in found.select(folded(found["changed"], found["proof"]), "root").collect())


def test_odd_rows(spark):
    rows = [(1, "en", None), (1, "en", ""), (1, "en", ""), (1, "de", "x"), (None, "en", "x"), (2, "en", "long " * 400_000)]
    docs = spark.createDataFrame([(*r, "clash", 5) for r in rows], "doc_id long, lang string, text string, group string, place int")
    result = manifest(docs, ["doc_id", "lang", "text"]).collect()
    assert len(result) == 3 and {tuple(r)[:5] for r in result} == _expected(rows)
    assert manifest(docs.limit(0), ["doc_id", "lang", "text"]).count() == 0
