"""A Merkle manifest of a text corpus, and the check of a later copy against it.

Every row is hashed to a leaf. The leaves of a source, in order, are hashed in runs of sixteen until
one node is left, and the sources' last nodes are hashed the same way to the root of the corpus. The
built levels are stored as node rows linked to their parents. A recursive query climbs from the
leaves to the root: each level appends a row with the siblings there, and folds in the hash of the
document as it is found now. Leaves of one run share all nodes above them, so they climb as one row, each with a hash
of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import store
from starmart.operators.keys import assign_keys
from starmart.operators.lookups import lookup

FANOUT = 16
RECORD = ("doc_id", "source", "lang", "n_chars", "text")

# Spark ends a recursive query after a number of rows, so that mistakes stop; this one ends at the root.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree, number, level, parent_tree, parent_number, position, hash, folds, CAST(array() AS array<binary>) AS siblings
  FROM {runs}
  UNION ALL
  SELECT c.tree, c.number, n.level, n.parent_tree, n.parent_number, n.position, n.hash,
    if(n.alone, c.folds, transform(c.folds, fold -> unhex(sha2(lower(concat(
      array_join(transform(slice(n.children, 1, c.position), h -> hex(h)), ''),
      hex(fold),
      array_join(transform(slice(n.children, c.position + 2, {fanout}), h -> hex(h)), ''))), 256)))),
    concat(slice(n.children, 1, c.position), slice(n.children, c.position + 2, {fanout}))
  FROM climb c JOIN {nodes} n
    ON n.level = c.level + 1 AND n.tree = c.parent_tree AND n.number = c.parent_number
)
SELECT tree, number, level, siblings,
  if(level IN ({source_levels}, {levels}), hash, NULL) AS hash,
  if(level = {levels}, folds, NULL) AS folds
FROM climb
"""


def digest(text: Column) -> Column:
    """SHA-256 as 32 bytes; half the size of its text."""
    return F.unhex(F.sha2(text, 256))


def hex_text(hashes: Column) -> Column:
    """The digests of an array as one text of lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(hashes, F.hex), ""))


def record_hash(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _levels(width: int) -> int:
    """Levels above ``width`` nodes until one is left; a lone node gets one that repeats it."""
    count = 0
    while width > 1:
        width, count = -(-width // FANOUT), count + 1
    return max(count, 1)


def _hash_runs(nodes: DataFrame, level: int, *carried: Column) -> DataFrame:
    """The parents of ``nodes`` (tree, number, width, hash): runs of a tree's neighbours become one node.

    ``width`` is the number of nodes in the tree. A node that is alone in its tree keeps its hash.
    """
    run = F.array_sort(F.collect_list(F.struct("number", "hash", *carried)))
    grouped = nodes.groupBy("tree", F.floor(F.col("number") / FANOUT).alias("number")).agg(
        run.alias("run"), F.first("width").alias("below")
    )
    children = F.col("run.hash")
    return grouped.select(
        F.lit(level).alias("level"),
        "tree",
        "number",
        F.ceil(F.col("below") / FANOUT).alias("width"),
        (F.col("below") == 1).alias("alone"),
        F.when(F.col("below") == 1, children[0]).otherwise(digest(hex_text(children))).alias("hash"),
        F.col("run") if carried else children.alias("children"),
    )


def _linked(nodes: DataFrame, last_of_source: bool) -> DataFrame:
    """``nodes`` with the place of their parent; the last node of a source belongs to the tree of sources."""
    number = F.col("tree") - 1 if last_of_source else F.col("number")
    return nodes.withColumns(
        {
            "parent_tree": F.lit(0).cast("long") if last_of_source else F.col("tree"),
            "parent_number": F.floor(number / FANOUT),
            "position": (number % FANOUT).cast("int"),
        }
    )


def check_copy(docs: DataFrame, found: str, record: tuple[str, ...] = RECORD) -> DataFrame:
    """Each row's proof in the manifest of ``docs``, and whether the text in column ``found`` still fits it.

    ``record`` names the hashed columns: row id, source, others, and the text last. Returns doc_id, leaf,
    subroot (of the row's source), root, proof_sha256 (hash of all siblings from the leaf to the root),
    folded_root (the root recomputed with the found text) and verified (whether it equals the root).

    Rows of a source are ordered by id, NULL last, then by leaf; equal rows are interchangeable.
    Sources are ordered by their bytes, NULL first. An empty table gives no rows.
    """
    row_id, source, *_, text = record
    recorded = [F.col(c) for c in record]
    leaves = docs.select(
        F.col(source).isNotNull().cast("int").alias("named"),
        F.col(source).alias("source"),
        F.col(row_id).alias("doc_id"),
        record_hash(recorded).alias("hash"),
        F.when(~F.col(text).eqNullSafe(F.col(found)), record_hash([*recorded[:-1], F.col(found)])).alias("changed"),
    )
    # Stored first, since sorting into ranges reads its input twice.
    leaves = assign_keys(store(leaves, "leaves"), ["named", "source", "doc_id", "hash"], "place")
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("width"))
    trees = store(assign_keys(sources, ["first"], "tree"), "trees")
    most, count = trees.agg(F.max("width"), F.count("*")).first()
    source_levels = _levels(most or 1)
    levels = source_levels + _levels(count)

    leaves = lookup(leaves, trees, ["source"], ["tree", "first", "width"], null_safe=True)
    leaves = leaves.withColumn("number", F.col("place") - F.col("first"))
    built = []
    for level in range(1, levels + 1):
        carried = (F.col("doc_id"), F.coalesce("changed", "hash").alias("found")) if level == 1 else ()
        below = leaves if level == 1 else built[-1]
        if level == source_levels + 1:
            below = below.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("number"), F.lit(count).alias("width"), "hash")
        built.append(store(_linked(_hash_runs(below, level, *carried), level == source_levels), f"nodes-{level}"))

    def others(at: Column) -> Column:
        """The other leaves of a run, with ``at`` counted from 0."""
        return F.concat(F.slice("run.hash", F.lit(1), at), F.slice("run.hash", at + 2, F.lit(FANOUT)))

    def fold(entry: Column, at: Column) -> Column:
        before, after = F.slice("run.hash", F.lit(1), at), F.slice("run.hash", at + 2, F.lit(FANOUT))
        return F.when(F.col("alone"), entry["found"]).otherwise(digest(hex_text(F.concat(before, F.array(entry["found"]), after))))

    runs = built[0].withColumn("folds", F.transform("run", fold))
    nodes = reduce(DataFrame.unionByName, built[1:])
    climbed = _climb(runs, nodes, source_levels, levels).groupBy("tree", "number").agg(
        F.array_sort(F.collect_list(F.struct("level", "siblings")))["siblings"].alias("siblings"),
        F.max(F.when(F.col("level") == source_levels, F.col("hash"))).alias("subroot"),
        F.max(F.when(F.col("level") == levels, F.col("hash"))).alias("root"),
        F.max("folds").alias("folds"),
    )
    rows = built[0].join(climbed, ["tree", "number"]).select(
        "run", F.posexplode("run").alias("at", "entry"), F.flatten("siblings").alias("siblings"), "folds", "subroot", "root"
    )
    folded = F.col("folds")[F.col("at")]
    return rows.select(
        "entry.doc_id",
        F.lower(F.hex("entry.hash")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"),
        F.lower(F.hex("root")).alias("root"),
        F.sha2(hex_text(F.concat(others(F.col("at")), "siblings")), 256).alias("proof_sha256"),
        F.lower(F.hex(folded)).alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )


def _climb(runs: DataFrame, nodes: DataFrame, source_levels: int, levels: int) -> DataFrame:
    """The stored rows of the recursive query: for each of the lowest runs one row per level up to the root."""
    spark = runs.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = spark.sql(CLIMB, runs=runs, nodes=nodes, source_levels=source_levels, levels=levels, fanout=FANOUT)
        return store(climbed, "proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
