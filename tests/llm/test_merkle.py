"""Test the Merkle manifest and its proofs against a pure-Python reference tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from showtally.llm import merkle
from showtally.llm.merkle import (
    build_manifest,
    read_manifest,
    find_unlisted_documents,
    verify_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_partitioned_df
from tests.support import get_physical_plan, rows, settings

DOCUMENTS_SCHEMA = "doc_id long, lang string, text string"
FIELDS = ("doc_id", "lang", "text")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(record: tuple) -> str:
    return sha(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in record
        )
    )


def reference_tree(
    digests: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each digest's inclusion proof, as (left siblings, right siblings) per level."""
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        children = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                (
                    "".join(children[parent][:offset]),
                    "".join(children[parent][offset + 1 :]),
                )
            )
        digests, positions = [sha(*siblings) for siblings in children], [
            position // fan_out for position in positions
        ]
    return digests[0], proofs


def reference_manifest(leaves: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return (doc_id, digest, subroot, root, proof) for each (group, doc_id, digest) leaf."""
    leaves = sorted(
        leaves, key=lambda leaf: [(value is not None, value) for value in leaf]
    )
    groups = [list(group) for _, group in groupby(leaves, key=lambda leaf: leaf[0])]
    trees = [
        reference_tree([digest for *_, digest in group], fan_out) for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (doc_id, digest, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (_, doc_id, digest), proof in zip(group, proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        digest = sha(left, digest, right)
    return digest


def assert_matches_reference(result_df, records: list[tuple], fan_out: int = 8) -> None:
    actual = result_df.collect()
    expected = reference_manifest(
        [(record[1], record[0], hash_leaf(record[:3])) for record in records], fan_out
    )
    assert sorted(
        ((*row[:4], list(map(tuple, row.proof))) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert all(row.verified and row.folded_root == row.root for row in actual)


@pytest.mark.parametrize(
    ("fan_out", "levels_per_step", "broadcast_bound"),
    [(8, 4, "1m"), (3, 2, "-1"), (8, 1, "1m")],
)
def test_trees_match_reference_for_skewed_groups(
    spark, tmp_path, fan_out, levels_per_step, broadcast_bound
):
    # The last two group keys sort in opposite orders under UTF-16 and UTF-8.
    sizes = {
        None: 9,
        "": 1,
        "de": 8,
        "en": 130,
        "es": 65,
        "a": 2,
        "b": 1,
        "B": 1,
        "～": 3,
        "𠮷": 1,
    }
    groups = [group for group, size in sizes.items() for _ in range(size)]
    records = [
        (i * 37 % 1000 - 500, group, f"text {i}") for i, group in enumerate(groups)
    ]
    docs_df = create_partitioned_df(spark, records, DOCUMENTS_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bound}):
        manifest = build_manifest(
            docs_df, str(tmp_path / "manifest"), FIELDS, fan_out=fan_out
        )
        with settings(spark, {"spark.sql.cteRecursionRowLimit": "10"}):
            result_df = verify_documents(
                manifest, docs_df, levels_per_step, leaves_per_shard=16
            )
            assert_matches_reference(result_df, records, fan_out)
    assert "UnionLoop" in get_physical_plan(result_df)


def test_shards_per_span_does_not_affect_proofs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle, "SHARDS_PER_SPAN", 3)
    records = [
        (doc_id, "en" if doc_id % 4 else "de", f"text {doc_id}")
        for doc_id in range(200)
    ]
    docs_df = create_partitioned_df(spark, records, DOCUMENTS_SCHEMA)
    manifest = build_manifest(docs_df, str(tmp_path / "manifest"), FIELDS)
    assert_matches_reference(
        verify_documents(manifest, docs_df, levels_per_step=2, leaves_per_shard=5),
        records,
    )


def test_root_replication_to_many_shards_is_distributed_across_tasks(spark):
    n_shards = 1_000_000
    root_df = create_partitioned_df(
        spark,
        [(1, 1, 256 * n_shards - 1)],
        "node long, first_leaf long, last_leaf long",
    )
    partition_stats = (
        merkle.replicate_to_shards(root_df, 256)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("shard"))
        .collect()
    )
    _, counts, sums = zip(*partition_stats)
    assert (sum(counts), sum(sums)) == (n_shards, sum(range(n_shards))) and max(
        counts
    ) < n_shards / 4


def test_handles_edge_case_texts_nulls_duplicates_and_column_collisions(
    spark, tmp_path
):
    records = [
        (doc_id, "en", text, "x", 1)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    records += [
        (None, None, None, None, None),
        (None, "en", "a", "x", 1),
        (3, "en", "other", "x", 1),
    ]
    records += [(5, "en", "copy", "x", 1)] * 20
    docs_df = create_partitioned_df(
        spark, records, f"{DOCUMENTS_SCHEMA}, digest string, position long"
    )
    assert_matches_reference(
        verify_documents(
            build_manifest(docs_df, str(tmp_path / "manifest"), FIELDS), docs_df
        ),
        records,
    )


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    records = [(doc_id, "en" if doc_id % 3 else "de", "Text") for doc_id in range(30)]
    build_manifest(
        create_partitioned_df(spark, records, DOCUMENTS_SCHEMA),
        str(tmp_path / "manifest"),
        FIELDS,
    )
    # Deliberate tampering: 0 is lowercased, 1 has a different language, 2 is deleted, 3 is duplicated and 99 is new.
    tampered = [
        (0, "de", "text"),
        (1, "de", "Text"),
        records[3],
        *records[3:],
        (99, "en", "Text"),
    ]
    manifest = read_manifest(spark, str(tmp_path / "manifest"))
    docs_df = create_partitioned_df(spark, tampered, DOCUMENTS_SCHEMA)
    failed = sorted(
        verify_documents(manifest, docs_df).filter("NOT verified").collect()
    )
    assert [(row.doc_id, row.root) for row in failed] == [
        (doc_id, manifest.root()) for doc_id in range(3)
    ]
    recomputed_roots = [
        compute_root_from_proof(hash_leaf(record), row.proof)
        for record, row in zip(tampered[:2], failed)
    ]
    assert [row.folded_root for row in failed] == [*recomputed_roots, None]
    assert rows(find_unlisted_documents(manifest, docs_df), "doc_id") == [
        (0,),
        (1,),
        (3,),
        (99,),
    ]


def test_single_leaf_is_the_root(spark, tmp_path):
    docs_df = create_partitioned_df(spark, [(4, None, "é")], DOCUMENTS_SCHEMA)
    digest = sha("1:4", "-", "2:é")
    result_df = verify_documents(
        build_manifest(docs_df, str(tmp_path / "manifest"), FIELDS), docs_df
    )
    assert rows(result_df) == [(4, digest, digest, digest, [], digest, True)]


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = build_manifest(
        create_partitioned_df(spark, [], DOCUMENTS_SCHEMA),
        str(tmp_path / "manifest"),
        FIELDS,
    )
    assert manifest.root() is None
    assert (
        verify_documents(
            manifest, create_partitioned_df(spark, [(1, "en", "a")], DOCUMENTS_SCHEMA)
        ).count()
        == 0
    )
