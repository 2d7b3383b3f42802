"""The Merkle manifest against one built by plain loops, on documents made up for these tests."""

import zlib
from hashlib import sha256

import pytest

from cadenza.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, at string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    return digest(*[field(row[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")])


def tree_of(leaves, fanout):
    """(root, siblings per leaf, level by level)"""
    level, under = list(leaves), [[i] for i in range(len(leaves))]
    proofs = [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + fanout, len(level))) for i in range(0, len(level), fanout)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(([level[k] for k in run if k < i], [level[k] for k in run if k > i]))
        level, under = [digest(*[level[i] for i in r]) for r in runs], [[x for i in r for x in under[i]] for r in runs]
    return level[0], proofs


def documents():
    langs = ["en"] * 37 + [None] * 5 + ["de"] + ["é", "fr"] * 4 + ["z"] * 8
    rows = [dict(doc_id=1000 - 7 * i, text=None if i % 9 == 0 else f"téxt {i}" * (i % 4), lang=lang, source=None if i % 5 else "",
                 n_chars=None if i % 11 == 0 else i, tree=1, at="x", root="r") for i, lang in enumerate(langs)]
    return rows + [dict(rows[3], text="long " * 20_000), dict(rows[4])]


def expected(rows, fanout=2):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], leaf_of(r))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree_of([leaf_of(r) for r in groups[n]], fanout) for n in names]
    root, upper = tree_of([t[0] for t in trees], fanout)
    out = []
    for name, (subroot, proofs), rest in zip(names, trees, upper):
        out += [(r, leaf_of(r), subroot, root, p + rest) for r, p in zip(groups[name], proofs)]
    return out


@pytest.mark.parametrize("fanout,levels", [(2, 2), (3, 1), (2, 12)])
def test_proofs_match_plain_trees(spark, fanout, levels):
    rows = documents()
    docs = spark.createDataFrame([tuple(r[f.split()[0]] for f in SCHEMA.split(", ")) for r in rows], SCHEMA)
    leaves = docs.withColumn("leaf", manifest.leaf_digest([docs[c] for c in manifest.FIELDS]))
    built = manifest.build_manifest(leaves, fanout, levels)
    assert built.columns == [*[c for c in leaves.columns if c != "root"], "subroot", "root", "proof"]
    got = sorted((r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.proof]) for r in built.collect())
    assert got == sorted((leaf, sub, root, [("".join(b), "".join(a)) for b, a in proof])
                         for _, leaf, sub, root, proof in expected(rows, fanout))


def test_report_finds_changed_lengths(spark, tmp_path):
    rows = documents()
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    spark.createDataFrame([tuple(r[c] for c in names) for r in rows], ", ".join(SCHEMA.split(", ")[:5])).write.parquet(
        f"{tmp_path}/documents.parquet")
    want = []
    for row, leaf, subroot, root, proof in expected(rows):
        node = dict(row)
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None:
            node["n_chars"] += 1
        node = leaf_of(node)
        for before, after in proof:
            node = digest(*before, node, *after)
        siblings = digest(*[x for before, after in proof for x in before + after])
        want.append((row["doc_id"], leaf, subroot, root, siblings, node, node == root))
    got = [tuple(r) for r in manifest.tampering_report(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(want) and {r[-1] for r in got} == {True, False}


def test_small_tables(spark):
    schema = "doc_id long, lang string, leaf string"
    assert manifest.build_manifest(spark.createDataFrame([], schema)).count() == 0
    one = manifest.build_manifest(spark.createDataFrame([(None, None, "ab")], schema)).collect()
    assert [(r.subroot, r.root, r.proof) for r in one] == [("ab", "ab", [])]
    two = manifest.build_manifest(spark.createDataFrame([(1, "b", "ab"), (1, "a", "cd")], schema)).collect()
    assert {(r.lang, r.subroot, r.root) for r in two} == {("a", "cd", digest("cd", "ab")), ("b", "ab", digest("cd", "ab"))}
