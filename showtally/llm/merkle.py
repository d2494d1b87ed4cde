"""Merkle manifests for datasets: one root hash covering all rows, and an inclusion proof for verifying each row.

Each group of rows, such as a language, has its own tree, and the groups' subroots are the leaves of a top-level tree.
Levels are built bottom-up and stored as rows that reference their parent. A recursive query then walks from each leaf
to the root, appending sibling digests to the leaf's proof and folding them into the row's current hash. Spark shuffles
all rows after each recursion step, so proofs hold only ids of sibling groups (``runs``) until the traversal ends.

Leaves are numbered by range partition and the fan-out is small, so no task holds an entire group. All paths share the
same few nodes near the root. To avoid join skew, each inner node is replicated for every shard of its descendant leaves,
and the traversal joins on node and shard. Digests are stored as bytes, and are hashed and returned as lowercase hex.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.paging import number_rows
from showtally.operators.tuning import get_shuffle_partitions, prepare_for_skew_join
from showtally.scratch import materialize

FAN_OUT = 8
LEAVES_PER_SHARD = 256
SHARDS_PER_SPAN = 4096
LEVELS_PER_STEP = 4

_DIGEST_BYTES = 32
_TOP_TREE_ID = -1

# Upper bound on tree depth, even with a fan-out of two.
_MAX_LEVELS = 64

# The anchor query selects the leaves. Each recursion step advances every row that has a parent to the end of that
# parent's precomputed ancestor path (``stride``). ``LIMIT ALL`` disables Spark's row limit for recursive queries.
_PROOF_PATH_SQL = """
WITH RECURSIVE climb AS (
    SELECT doc_id, leaf, shard, parent, place, claimed AS folded,
           CAST(array() AS ARRAY<BIGINT>) AS runs, CAST(array() AS ARRAY<INT>) AS places
    FROM {leaves}
    UNION ALL
    SELECT climb.doc_id, climb.leaf, climb.shard, stride.parent, stride.place,
           aggregate(
               arrays_zip(stride.children, array_prepend(stride.places, climb.place))
                   ::ARRAY<STRUCT<run: BINARY, place: INT>>,
               climb.folded,
               (digest, up) -> unhex(sha2(lower(hex(overlay(up.run, digest, up.place * length(digest) + 1))), 256))
           ),
           concat(climb.runs, stride.runs),
           concat(climb.places, array(climb.place), stride.places)
    FROM climb JOIN {strides} AS stride ON climb.parent = stride.node AND climb.shard = stride.shard
)
SELECT doc_id, leaf, shard, folded, runs, places FROM climb WHERE parent IS NULL LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """The ``nodes`` of a Merkle tree over rows that are identified by ``id_col`` and hashed on ``fields``.

    The ``node`` key consists of a tree, a level and an index. Each node has a ``digest``, a ``parent`` (null for the
    root), an index (``place``) among the parent's ``children``, an ``is_subroot`` flag, and the range of descendant
    leaves from ``first_leaf`` to ``last_leaf``. Leaves have a ``doc_id`` and no children.
    """

    nodes: DataFrame
    id_col: str
    fields: tuple[str, ...]

    def root(self) -> str | None:
        """Return the root digest of the dataset, or ``None`` if it is empty."""
        root_row = (
            self.nodes.filter(F.col("parent").isNull())
            .select(_to_hex("digest"))
            .first()
        )
        return root_row and root_row[0]

    def leaves(self) -> DataFrame:
        """Return the leaf nodes, one per dataset row."""
        return self.nodes.filter(F.col("children").isNull())


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def build_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str],
    group_col: str = "lang",
    id_col: str = "doc_id",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash each row's ``fields`` into a leaf and write the full tree to ``folder``, which must not already exist.

    Leaves are sorted by id within each group. On each level, every ``fan_out`` consecutive nodes (possibly fewer at the
    end) are hashed into a parent until one remains. The subroots, sorted by group, form the root in the same way.

    Null groups and ids sort first, and a null field hashes differently from an empty one. Rows sharing an id are sorted
    by digest, and duplicate rows each get a leaf. Other columns are ignored, and empty input produces no nodes.
    """
    if fan_out < 2:
        raise ValueError("A node must have room for at least two children.")
    hashed = docs.select(
        F.struct(F.col(group_col).alias("name")), id_col, leaf_digest(fields)
    )
    # Materialize first, because sorting reads its input twice.
    materialized = materialize(hashed.toDF("group", "doc_id", "digest"), "leaves")
    numbered = number_rows(materialized, materialized.columns)
    group_ranges = numbered.groupBy("group").agg(
        F.min("position").alias("first"), F.count("*").alias("width")
    )
    groups = number_rows(group_ranges, ["group"], "tree")
    n_groups, max_width = groups.agg(
        F.count("*"), F.coalesce(F.max("width"), F.lit(0))
    ).first()

    leaves = numbered.join(groups, "group").select(
        _node_key("tree", F.lit(0), F.col("position") - F.col("first")).alias("node"),
        "width",
        *[F.col("position").alias(bound) for bound in ("first_leaf", "last_leaf")],
        "digest",
        F.lit(None).cast("binary").alias("children"),
        "doc_id",
    )
    group_nodes = _build_tree_levels(materialize(leaves, "level"), max_width, fan_out)
    is_subroot = (F.col("node.tree") != _TOP_TREE_ID) & (F.col("width") == 1)
    top_leaf_cols = {
        "node": _node_key(F.lit(_TOP_TREE_ID), F.lit(0), F.col("node.tree") - 1),
        "width": F.lit(n_groups),
    }
    top_nodes = _build_tree_levels(
        group_nodes.filter(is_subroot).withColumns(top_leaf_cols), n_groups, fan_out
    ).filter("node.level > 0")

    child_key, width = (
        F.when(is_subroot, top_leaf_cols[name]).otherwise(F.col(name))
        for name in ("node", "width")
    )
    link_cols = {
        "parent": F.when(width > 1, _parent_key(child_key, fan_out)),
        "place": (child_key["index"] % fan_out).cast("int"),
        "is_subroot": is_subroot,
    }
    nodes = group_nodes.unionByName(top_nodes).withColumns(link_cols).drop("width")
    nodes.withMetadata(
        "digest", {"id_col": id_col, "fields": list(fields)}
    ).write.parquet(folder)
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by ``build_manifest``."""
    nodes = spark.read.parquet(folder)
    metadata = nodes.schema["digest"].metadata
    return Manifest(nodes, metadata["id_col"], tuple(metadata["fields"]))


def verify_documents(
    manifest: Manifest,
    docs: DataFrame,
    levels_per_step: int = LEVELS_PER_STEP,
    leaves_per_shard: int = LEAVES_PER_SHARD,
) -> DataFrame:
    """Return each leaf's inclusion proof and whether the current row with its id still verifies against the root.

    ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. For each level from the leaf up,
    the proof holds the sibling digests ``before`` and ``after`` the node on the path. ``folded_root`` is the root
    recomputed from the proof and the row in ``docs``, and ``verified`` is true if it equals ``root``.
    ``levels_per_step`` and ``leaves_per_shard`` only affect performance.

    If no row has the leaf's id, ``folded_root`` is null and ``verified`` is false. Ids are compared null-safely. If
    several rows share an id, the leaf is checked against one with a matching digest, falling back to the smallest
    digest. Columns that are not hashed are ignored, and either input may be empty.
    """
    leaf_shard = _int_div(F.col("first_leaf"), leaves_per_shard)
    leaves = manifest.leaves().withColumns(
        {"leaf": F.col("digest"), "shard": leaf_shard}
    )
    claims = _with_claimed_digests(
        leaves.select("doc_id", "leaf", "shard", "parent", "place"),
        _hash_documents(manifest, docs),
    )
    inner_nodes = _inner_nodes(manifest)
    ancestor_paths = replicate_to_shards(
        _build_ancestor_paths(inner_nodes, levels_per_step), leaves_per_shard
    )
    sql_inputs = {
        "leaves": materialize(claims, "claims"),
        "strides": materialize(ancestor_paths, "strides"),
    }
    proof_paths = docs.sparkSession.sql(_PROOF_PATH_SQL, **sql_inputs)

    # Each shard's lookup map stays small: one sibling group for every few leaves, plus at most two more per level.
    entries = F.collect_list(
        F.struct("run", F.struct("children", "digest", "is_subroot"))
    )
    shard_lookup = (
        replicate_to_shards(inner_nodes, leaves_per_shard)
        .groupBy("shard")
        .agg(F.map_from_entries(entries).alias("known"))
    )
    resolved = proof_paths.join(shard_lookup, "shard", "left").withColumn(
        "runs", F.transform("runs", lambda run_id: F.col("known")[run_id])
    )
    subroot = F.coalesce(
        F.get(F.filter("runs", lambda run: run["is_subroot"]), 0)["digest"], "leaf"
    )
    root = F.coalesce(F.try_element_at("runs", F.lit(-1))["digest"], "leaf")
    return resolved.select(
        "doc_id",
        _to_hex("leaf").alias("leaf"),
        _to_hex(subroot).alias("subroot"),
        _to_hex(root).alias("root"),
        F.zip_with("runs.children", "places", _sibling_digests).alias("proof"),
        _to_hex("folded").alias("folded_root"),
        F.col("folded").eqNullSafe(root).alias("verified"),
    )


def find_unlisted_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for rows missing from the manifest: new or modified rows, and extra duplicates."""
    manifest_digests = manifest.leaves().select("doc_id", "digest")
    return (
        _hash_documents(manifest, docs)
        .exceptAll(manifest_digests)
        .select("doc_id", _to_hex("leaf").alias("leaf"))
    )


def replicate_to_shards(nodes: DataFrame, leaves_per_shard: int) -> DataFrame:
    """Replicate each node once per ``shard`` of its descendant leaves, dropping the leaf range columns.

    The root covers every shard, so exploding it in one task would cause skew. The few nodes that cover more than two
    shards are therefore split into spans of shards, which are repartitioned before being exploded.
    """
    first_shard, last_shard = (
        _int_div(F.col(bound), leaves_per_shard)
        for bound in ("first_leaf", "last_leaf")
    )
    spans = nodes.withColumn(
        "span", F.explode(F.sequence(first_shard, last_shard, F.lit(SHARDS_PER_SPAN)))
    )
    is_wide = last_shard > first_shard + 1
    repartitioned = spans.filter(is_wide).repartition(
        get_shuffle_partitions(nodes), "node", "span"
    )
    shard = F.explode(
        F.sequence("span", F.least(F.col("span") + SHARDS_PER_SPAN - 1, last_shard))
    )
    return (
        spans.filter(~is_wide)
        .unionByName(repartitioned)
        .withColumn("shard", shard)
        .drop("span", "first_leaf", "last_leaf")
    )


def _to_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _node_key(tree: Column | str, level: Column, index: Column) -> Column:
    return F.struct(tree, level, index).cast(
        "struct<tree: long, level: int, index: long>"
    )


def _parent_key(node: Column, fan_out: int) -> Column:
    return _node_key(node["tree"], node["level"] + 1, _int_div(node["index"], fan_out))


def _sibling_digests(children: Column, place: Column) -> Column:
    """Return the sibling digests before and after the child at index ``place``."""
    offset = place * _DIGEST_BYTES
    before = F.substring(children, 1, offset)
    after = F.substr(children, offset + _DIGEST_BYTES + 1)
    return F.struct(_to_hex(before).alias("before"), _to_hex(after).alias("after"))


def _build_tree_levels(
    base_level: DataFrame, max_width: int, fan_out: int
) -> DataFrame:
    """Return the given nodes and all their ancestors. ``width`` is the number of nodes on that level of the tree."""
    levels = [base_level]
    while max_width > 1:
        parent_width = _int_div(F.col("width") + fan_out - 1, fan_out).alias("width")
        by_parent = (
            levels[-1]
            .filter("width > 1")
            .groupBy(_parent_key(F.col("node"), fan_out).alias("node"), parent_width)
        )
        child_digests = F.sort_array(F.collect_list(F.struct("first_leaf", "digest")))[
            "digest"
        ]
        children = F.aggregate(
            child_digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest)
        )
        leaf_range = F.min("first_leaf").alias("first_leaf"), F.max("last_leaf").alias(
            "last_leaf"
        )
        parents = by_parent.agg(*leaf_range, children.alias("children"))
        levels.append(
            materialize(
                parents.withColumn("digest", F.unhex(F.sha2(_to_hex("children"), 256))),
                "level",
            )
        )
        max_width = -(-max_width // fan_out)
    return reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )


def _hash_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    return docs.select(manifest.id_col, leaf_digest(manifest.fields)).toDF(
        "doc_id", "leaf"
    )


def _with_claimed_digests(leaves: DataFrame, doc_hashes: DataFrame) -> DataFrame:
    """Add ``claimed``, the digest of the current row matched to each leaf."""
    join_key = F.struct("doc_id").alias("known_as")
    distinct_hashes = materialize(
        doc_hashes.select(join_key, "leaf").distinct(), "hashes"
    )
    min_digests = distinct_hashes.groupBy("known_as").agg(
        F.min("leaf").alias("smallest")
    )
    matched = (
        leaves.select("*", join_key)
        .join(
            distinct_hashes.withColumn("intact", F.lit(True)),
            ["known_as", "leaf"],
            "left",
        )
        .join(prepare_for_skew_join(min_digests), "known_as", "left")
    )
    claimed = F.when(F.col("intact"), F.col("leaf")).otherwise(F.col("smallest"))
    return matched.select(*leaves.columns, claimed.alias("claimed"))


def _inner_nodes(manifest: Manifest) -> DataFrame:
    """Return the non-leaf nodes, adding ``run`` as a unique id for each node's group of children."""
    level = F.col("node.level") + F.when(
        F.col("node.tree") == _TOP_TREE_ID, _MAX_LEVELS
    ).otherwise(0)
    run_id = F.col("first_leaf") * 2 * _MAX_LEVELS + level
    return manifest.nodes.filter(F.col("children").isNotNull()).withColumn(
        "run", run_id
    )


def _build_ancestor_paths(inner_nodes: DataFrame, max_levels: int) -> DataFrame:
    """Collect ``runs`` and ``children`` along each inner node's path to the root, for up to ``max_levels`` nodes.

    ``places`` holds the path's child index in each run after the first. ``parent`` and ``place`` refer to the last node.
    """
    parents = inner_nodes.select(
        F.struct("node", "run", "children", "parent", "place").alias("upper")
    )
    initial_cols = {
        "runs": F.array("run"),
        "children": F.array("children"),
        "places": F.array().cast("array<int>"),
    }
    paths = inner_nodes.withColumns(initial_cols).select(
        "node", "first_leaf", "last_leaf", "parent", "place", *initial_cols
    )
    extended_cols = {
        "runs": F.array_append("runs", F.col("upper.run")),
        "children": F.array_append("children", F.col("upper.children")),
        "places": F.array_append("places", F.col("place")),
        "parent": F.col("upper.parent"),
        "place": F.col("upper.place"),
    }
    updates = {
        name: F.when(F.isnull("parent"), F.col(name)).otherwise(value)
        for name, value in extended_cols.items()
    }
    for _ in range(max_levels - 1):
        paths = (
            paths.join(parents, F.col("parent") == F.col("upper.node"), "left")
            .withColumns(updates)
            .drop("upper")
        )
    return paths
