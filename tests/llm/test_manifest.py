"""The manifest against a plain Merkle tree. All texts are made up."""

import hashlib

from pyspark.sql import functions as F

from starmart.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found string, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The last node and, for every first node, its siblings on the way there as (left, right) pairs."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for at in range(len(run)):
                for i in below[start + at]:
                    paths[i].append((run[:at], run[at + 1 :]))
            parents.append(digest(*run))
            groups.append(sum(below[start : start + 16], []))
        nodes, below = parents, groups
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    lists = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is None, r[0] or 0, leaf(*r[:5]))) for s in sources]
    trees = [tree([leaf(*r[:5]) for r in group]) for group in lists]
    root, upper = tree([node for node, _ in trees])
    out = []
    for group, (subroot, paths), above in zip(lists, trees, upper):
        for row, path in zip(group, paths):
            path, folded = path + above, leaf(*row[:4], row[5])
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*[h for before, after in path for h in before + after])
            out.append((row[0], leaf(*row[:5]), subroot, root, proof, folded, folded == root))
    return out


def by_text(rows):
    return sorted(map(str, rows))


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    assert by_text(map(tuple, manifest.check_copy(docs, "found").collect())) == by_text(expected(rows))


def test_sources_of_all_sizes_and_odd_rows(spark):
    sizes = {"b": 1, "a": 16, "é": 17, None: 2, "big": 300, **{f"s{i}": 1 for i in range(14)}}
    rows = [(n, s, "en", n * 2, f"Text {n}é", f"Text {n}é") for s, size in sizes.items() for n in range(size)]
    rows[5] = (*rows[5][:5], "text 5é")  # tampered with
    rows += [(900, "a", None, None, None, None), (901, "a", "en", 0, "", None), rows[7], (None, "a", "en", 1, "x", "x")]
    check(spark, rows)


def test_a_single_row_is_its_own_root(spark):
    check(spark, [(1, "a", "en", 1, "x", "x")])
    check(spark, [(1, None, "en", 1, "x", "y")])


def test_no_rows(spark):
    assert manifest.check_copy(spark.createDataFrame([], SCHEMA), "found").collect() == []


def test_the_recursive_query_leaves_the_session_as_it_was(spark):
    before = spark.conf.get(manifest.ROW_LIMIT)
    docs = spark.range(40).selectExpr("id AS doc_id", "'a' AS source", "'en' AS lang", "1L AS n_chars", "'x' AS text")
    assert manifest.check_copy(docs.withColumn("found", F.lit("x")), "found").where("verified").count() == 40
    assert spark.conf.get(manifest.ROW_LIMIT) == before
