"""Build a prefix trie of conversations, showing where they branch and how many tokens prefix sharing would save.

Turns are reduced to 128-bit hashes before any shuffle. The conversations' hash paths are then range-partitioned into
shards, and each shard computes its nodes from a padded matrix (see ``turn_matrix``). The conversation id is part of
the range key, so a first turn or a whole conversation shared by most rows is spread across many shards. The few nodes
that span shard boundaries are merged afterwards.

To bound the matrix width, a long conversation is split into segments (*strips*), one per depth range (*band*). Each
strip is keyed by its *stem*, a hash of all preceding turns. The subtree totals under each stem are computed first and
propagated to the earlier strips of the stem's lowest-id conversation. Stems and subtree totals are both running totals
computed in chunks, so no task has to hold a whole conversation, however long.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.frames import (
    SKEW_THRESHOLD_ROWS,
    limit_arrow_batch_size,
    row_number_by_key,
    sanitize_text,
)
from showtally.llm.running import RunningTotals
from showtally.llm.turn_matrix import (
    ID_BYTES,
    NODE_SCHEMA,
    SUM_COLUMNS,
    build_shard_nodes,
)
from showtally.scratch import materialize

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    *SUM_COLUMNS,
    "ends_sha256",
)

_STRIP_FIELDS = ("band", "path", "sizes", "continues")
_ROOT_STEM = bytes(ID_BYTES)
_STEM_WORDS = ID_BYTES // 4
_SHARD_NODE_SCHEMA = NODE_SCHEMA.append(pa.field("shard", pa.int64()))
_END_DIGEST_SCHEMA = pa.schema({"prefix": pa.binary(), "ends_sha256": pa.string()})


@dataclass(frozen=True)
class TrieSizeConfig:
    """Size limits for building the trie. None of them affects the result.

    ``band`` is the number of turns per strip, and ``shard`` the number of strips per shard. ``crowded`` and
    ``stretch`` are the maximum numbers of turns and strips, respectively, in one window partition.
    """

    band: int = 32
    shard: int = 1 << 17
    crowded: int = SKEW_THRESHOLD_ROWS
    stretch: int = 1 << 12


def build_prefix_trie(
    turns: DataFrame,
    turnless: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    size_col: str | None = None,
    sizes: TrieSizeConfig = TrieSizeConfig(),
) -> DataFrame:
    """Return one row of ``NODE_COLUMNS`` for the root and for each distinct conversation prefix.

    Turns are equal if their role and text match. A node is keyed by ``depth`` and ``conv_id``, the lowest id among its
    ``n_convs`` conversations, so its prefix is that conversation's first ``depth`` turns. ``n_leaves`` and
    ``saved_tokens`` are totals over its subtree, including itself: each node saves its last turn ``n_convs - 1`` times.
    A turn's size is its length in code points, or ``size_col`` (such as a token count), which must be the same for
    equal turns. ``ends_sha256`` is the hash of the sorted, comma-separated ids of the conversations that end at the
    node. ``turnless`` lists conversation ids to include even if they have no turns.

    A null role or text is treated as empty, and a null size as 0. Null turn numbers sort first, and ties are broken by
    the turn's hash. A duplicate row counts as an additional turn. Rows with a null id and other columns are ignored.
    If there are no conversations, the result is empty, without a root node.
    """
    role = sanitize_text(role_col)
    text = sanitize_text(text_col)
    turn_hash = F.unhex(
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    )
    size = F.coalesce(F.col(size_col), F.lit(0)) if size_col else F.length(text)
    hashed = turns.select(
        F.col(id_col).cast("long"),
        turn_col,
        F.substring(turn_hash, 1, ID_BYTES),
        size.cast("long"),
    )
    hashed = materialize(
        hashed.toDF("conv_id", "turn", "hash", "size").dropna(subset="conv_id"), "turns"
    )
    strips = _build_strips(hashed, sizes)
    if turnless is not None:
        extra_ids = turnless.select(
            F.col(id_col).cast("long").alias("conv_id")
        ).dropna()
        root_strip = F.inline(
            F.array(_empty_strip(F.lit(0), F.lit(_ROOT_STEM), continues=False))
        )
        empty_convs = extra_ids.distinct().join(
            hashed.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        strips = strips.unionByName(empty_convs.select("conv_id", root_strip))

    limit_arrow_batch_size(turns)
    strips = materialize(strips, "strips")
    return (
        _build_nodes(_with_descendant_sums(strips, sizes), sizes)
        .where("step > 0 OR band = 0")
        .select(*NODE_COLUMNS)
    )


def _build_strips(hashed: DataFrame, sizes: TrieSizeConfig) -> DataFrame:
    """Return one row per conversation and band, with ``path`` (stem and turn hashes), ``sizes`` and ``continues``."""
    numbered = row_number_by_key(
        hashed, "conv_id", ["turn", "hash", "size"], sizes.crowded
    )
    # Each band's first turn is also copied to the previous band, so that its ``continues`` flag can be set.
    depths = (F.greatest(F.col("position") - offset, F.lit(0)) for offset in (2, 1))
    bands = F.explode(
        F.sequence(
            *[F.call_function("div", depth, F.lit(sizes.band)) for depth in depths]
        )
    )
    band_turns = F.slice(
        F.sort_array(F.collect_list(F.struct("position", "hash", "size"))),
        1,
        sizes.band,
    )
    path = F.aggregate(
        band_turns["hash"], F.lit(b""), lambda acc, turn_hash: F.concat(acc, turn_hash)
    )
    agg_exprs = (
        path.alias("path"),
        band_turns["size"].alias("sizes"),
        (F.count("*") > sizes.band).alias("continues"),
    )
    strips = (
        numbered.withColumn("band", bands).groupBy("conv_id", "band").agg(*agg_exprs)
    )

    max_turns = hashed.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    with_stems = _with_stems(strips, max_turns // sizes.band, sizes)
    # A conversation that ends on a band boundary still belongs to the next stem, and may have its lowest id.
    ends_on_boundary = (F.size("sizes") == sizes.band) & ~F.col("continues")
    trailing_strip = F.when(
        ends_on_boundary,
        _empty_strip(F.col("band") + 1, F.col("next_stem"), continues=True),
    )
    return with_stems.select(
        "conv_id",
        F.inline(F.array_compact(F.array(F.struct(*_STRIP_FIELDS), trailing_strip))),
    )


def _with_stems(strips: DataFrame, last_band: int, sizes: TrieSizeConfig) -> DataFrame:
    """Prepend each strip's stem to its ``path`` and add a ``next_stem`` column.

    The stem is the XOR of the earlier strips' hashes, which is a running total; a hash chain would require a loop.
    """
    digest = F.sha2(
        F.concat(F.col("band").cast("string").cast("binary"), F.lit(b":"), "path"), 256
    )
    words = {
        f"word{i}": F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(_STEM_WORDS)
    }
    hashed = strips.withColumns(words).withColumn("own", F.struct(*words))
    running_xor = RunningTotals("conv_id", "band", sizes.stretch, F.bit_xor, _xor).of(
        hashed, list(words), last_band
    )
    stem = _words_to_stem(_xor(F.col(name), F.col("own")[name]) for name in words)
    next_stem = _words_to_stem(map(F.col, words))
    return running_xor.withColumns(
        {"path": F.concat(stem, "path"), "next_stem": next_stem}
    )


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _words_to_stem(words: Iterable[Column]) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(word), 8, "0") for word in words]))


def _empty_strip(band: Column, stem: Column, continues: bool) -> Column:
    values = band.cast("long"), stem, F.array().cast("array<long>"), F.lit(continues)
    return F.struct(*[value.alias(name) for name, value in zip(_STRIP_FIELDS, values)])


def _with_descendant_sums(strips: DataFrame, sizes: TrieSizeConfig) -> DataFrame:
    """Add to each strip the ``SUM_COLUMNS`` of the later stems in which its conversation has the lowest id."""
    zero_sums = dict.fromkeys(SUM_COLUMNS, F.lit(0).cast("long"))
    non_root_strips = strips.where("band > 0").withColumns(zero_sums)
    last_band = non_root_strips.agg(F.max("band")).first()[0]
    if last_band is None:
        return strips.withColumns(zero_sums)
    stems = (
        _build_nodes(non_root_strips, sizes)
        .where("step = 0")
        .select("conv_id", "band", *SUM_COLUMNS)
    )
    band_sums = (
        non_root_strips.select("conv_id", "band")
        .join(stems, ["conv_id", "band"], "left")
        .fillna(0, list(SUM_COLUMNS))
    )
    reverse_totals = RunningTotals("conv_id", "band", sizes.stretch, backwards=True)
    subtree_sums = reverse_totals.of(band_sums, ["n_leaves", "saved_tokens"], last_band)
    descendant_sums = materialize(
        subtree_sums.withColumn("band", F.col("band") - 1), "stems"
    )
    return strips.join(descendant_sums, ["conv_id", "band"], "left").fillna(
        0, list(SUM_COLUMNS)
    )


def _build_nodes(strips: DataFrame, sizes: TrieSizeConfig) -> DataFrame:
    """Build the fully merged trie nodes for all strips, including the stem nodes at ``step`` 0."""
    num_shards = max(
        strips.sparkSession.sparkContext.defaultParallelism,
        math.ceil(strips.count() / sizes.shard),
    )
    partitioned = strips.repartitionByRange(num_shards, "path", "conv_id")
    shard_nodes = materialize(
        partitioned.mapInArrow(
            _build_shard_nodes, from_arrow_schema(_SHARD_NODE_SCHEMA)
        ),
        "nodes",
    )
    partials = shard_nodes.where(F.col("prefix").isNotNull())
    complete = shard_nodes.where(F.col("prefix").isNull())
    merged = materialize(_merge_partial_nodes(partials), "boundaries")

    # A shard keys a boundary node by its lowest local conversation id, which may not be the global minimum.
    id_mapping = partials.join(
        merged.select("prefix", F.col("conv_id").alias("smallest")), "prefix"
    ).select(
        F.col("conv_id").alias("parent_conv_id"),
        "band",
        (F.col("step") + 1).alias("step"),
        "smallest",
    )
    reparented = complete.where("open_parent").join(
        materialize(id_mapping, "names"), ["parent_conv_id", "band", "step"]
    )
    reparented = reparented.withColumn("parent_conv_id", F.col("smallest")).drop(
        "smallest"
    )
    local_nodes = (
        complete.where("NOT open_parent")
        .unionByName(reparented)
        .withColumn("ends_sha256", F.sha2("ends", 256))
    )
    nodes = local_nodes.unionByName(merged, allowMissingColumns=True)
    return nodes.withColumn("depth", F.col("band") * sizes.band + F.col("step"))


def _build_shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        for nodes in build_shard_nodes(pa.Table.from_batches(buffered)):
            yield nodes.append_column(
                "shard", pa.array(np.full(len(nodes), TaskContext.get().partitionId()))
            )


def _prefix_at(step: Column) -> Column:
    return F.substring("prefix", 1, ((step + 1) * ID_BYTES).cast("int"))


def _merge_partial_nodes(partials: DataFrame) -> DataFrame:
    """Merge each boundary node's per-shard partials, and roll up its contribution to itself and its ancestors."""
    merged = partials.groupBy("prefix", "band", "step").agg(
        F.min("conv_id").alias("conv_id"),
        F.min_by("size", "conv_id").alias("size"),
        F.bool_or("goes_on").alias("goes_on"),
        *[F.sum(name).alias(name) for name in ("n_convs", *SUM_COLUMNS)],
    )
    ancestors = merged.withColumn(
        "above", F.explode(F.sequence(F.lit(0).cast("long"), "step"))
    )
    agg_exprs = {
        "n_children": F.count_if(F.col("above") == F.col("step") - 1),
        "n_leaves": F.count_if(~F.col("goes_on")),
        "saved_tokens": F.sum((F.col("n_convs") - 1) * F.col("size")),
    }
    rollups = ancestors.groupBy(_prefix_at(F.col("above")).alias("prefix")).agg(
        F.struct(*[total.alias(name) for name, total in agg_exprs.items()]).alias(
            "credit"
        )
    )
    parents = merged.select(
        F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    sorted_ends = (
        partials.select("prefix", "shard", "ends")
        .repartition("prefix")
        .sortWithinPartitions("prefix", "shard")
    )
    return (
        merged.join(rollups, "prefix")
        .join(
            sorted_ends.mapInArrow(_hash_ends, from_arrow_schema(_END_DIGEST_SCHEMA)),
            "prefix",
        )
        .withColumn("parent", _prefix_at(F.col("step") - 1))
        .join(parents, "parent", "left")
        .withColumns(
            {name: F.col(name) + F.col("credit")[name] for name in SUM_COLUMNS}
        )
        .drop("credit", "parent")
    )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each boundary node's ``ends``. SHA-256 is sequential, so the id lists must be streamed in shard order."""
    rows = chain.from_iterable(
        zip(batch["prefix"].to_pylist(), batch["ends"].to_pylist()) for batch in batches
    )
    for prefix, group in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256()
        for i, ends in enumerate(filter(None, map(itemgetter(1), group))):
            digest.update(f",{ends}".encode() if i else ends.encode())
        yield pa.record_batch([[prefix], [digest.hexdigest()]], _END_DIGEST_SCHEMA)
