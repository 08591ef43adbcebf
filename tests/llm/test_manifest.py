"""Merkle manifests against trees that are hashed in full; the rows are made up for the tests."""

import hashlib

from kirana.llm.manifest import Manifest, digest, folded_root, proof_digest
from kirana.session import workspace

ROWS = [(7919 * (100 * g + j) % 1009, s, None if j == 2 else f"text\n{j}")
        for g, (s, n) in enumerate(((None, 3), ("a", 1), ("b", 11), ("é", 4))) for j in range(n)]
CHANGED = {i for i, _, _ in ROWS if i % 3 == 0}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def full_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, per leaf, the digests before and after its path on each level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 3
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
            place[i] = at // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: full_tree([sha("".join(map(field, r))) for r in groups[s]]) for s in names}
    root, tops = full_tree([trees[s][0] for s in names])
    return {r[0]: (trees[s][0], root, path + top) for s, top in zip(names, tops) for r, path in zip(groups[s], trees[s][1])}


def leaves(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return docs.select("doc_id", "source", digest("doc_id", "source", "text").alias("digest"))


def test_proofs_equal_those_of_the_full_tree(spark):
    for apart in (1, 2, 6):
        manifest = Manifest.write(leaves(spark, ROWS), workspace(spark, "manifest-test"), apart=apart)
        got = {r.doc_id: (r.subroot, r.root, [tuple(s) for s in r.proof]) for r in manifest.proofs().collect()}
        assert got == expected(ROWS)


def test_a_stored_manifest_tells_changed_documents(spark):
    path = workspace(spark, "manifest-test")
    Manifest.write(leaves(spark, ROWS), path)
    changed = leaves(spark, [(i, s, "changed" if i in CHANGED else t) for i, s, t in ROWS]).select("doc_id", "digest")
    manifest = Manifest.read(spark, path)
    checked = (manifest.proofs().drop("digest").join(changed, "doc_id")
               .select("doc_id", folded_root("digest", "proof").alias("folded"), proof_digest("proof").alias("p")).collect())
    assert {r.doc_id for r in checked if r.folded != manifest.root()} == CHANGED
    steps = {i: p for i, (_, _, p) in expected(ROWS).items()}
    assert all(r.p == sha("".join(a + b for a, b in steps[r.doc_id])) for r in checked)


def test_repeated_rows_and_single_rows(spark):
    rows = [(7, "a", "x"), (7, "a", "x"), (7, "a", "y"), (None, "a", None)]
    for some in (rows, rows[:1]):
        manifest = Manifest.write(leaves(spark, some), workspace(spark, "manifest-test"))
        proofs = manifest.proofs().select(folded_root("digest", "proof").alias("r"), "root").collect()
        assert len(proofs) == len(some) and all(r.r == r.root == manifest.root() for r in proofs)


def test_a_table_without_documents_has_no_root(spark):
    manifest = Manifest.write(leaves(spark, []), workspace(spark, "manifest-test"))
    assert manifest.root() is None and manifest.proofs().count() == 0
