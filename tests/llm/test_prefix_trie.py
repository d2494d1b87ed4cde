"""Test the conversation prefix trie against a pure-Python reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from showtally.llm.prefix_trie import NODE_COLUMNS, TrieSizeConfig, build_prefix_trie
from tests.llm.corpus import EDGE_CASE_TEXTS, create_partitioned_df
from tests.support import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def ends(*conv_ids: int) -> str:
    return hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_leaves = Counter()
    saved_chars = Counter()
    for path, conv_ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            n_leaves[path[:depth]] += not n_children[path]
            saved_chars[path[:depth]] += (
                (len(conv_ids) - 1) * len(path[-1][1]) if path else 0
            )

    def build_node(path: tuple, conv_ids: list[int]) -> tuple:
        parent = ids_by_prefix[path[:-1]][0] if path else None
        terminal_ids = [
            conv_id for conv_id in conv_ids if len(conversations[conv_id]) == len(path)
        ]
        return (
            conv_ids[0],
            len(path),
            parent,
            len(conv_ids),
            n_children[path],
            n_leaves[path],
            saved_chars[path],
            ends(*terminal_ids),
        )

    return sorted(
        build_node(path, conv_ids) for path, conv_ids in ids_by_prefix.items()
    )


def table(spark, conversations: dict[int, list[tuple]]):
    records = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_partitioned_df(spark, records, TURNS_SCHEMA)


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello")
    short = ("bot", "hi")
    long = ("bot", "héllo 𠮷")
    turns_df = table(
        spark,
        {
            10: [hello, short],
            9: [hello, short],
            2: [hello, long],
            30: [hello],
            4: [("bot", "hello")],
        },
    )
    assert rows(
        build_prefix_trie(
            turns_df,
            turnless=create_partitioned_df(
                spark, [(7,), (7,), (9,), (None,)], "conv_id long"
            ),
        )
    ) == [
        (2, 0, None, 6, 2, 3, 17, ends(7)),
        (2, 1, 2, 4, 2, 2, 17, ends(30)),
        (2, 2, 2, 1, 0, 1, 0, ends(2)),
        (4, 1, 2, 1, 0, 1, 0, ends(4)),
        (9, 2, 2, 2, 0, 1, 2, ends(9, 10)),
    ]


def test_chunked_processing_of_long_shared_prefixes_matches_reference(spark):
    rng = random.Random(2)
    shared = [("user", rng.choice(["a", "bb", "ccc"])) for _ in range(120)]
    conversations = {
        5: shared,
        3: shared[:54],
        8: shared,
        1: shared[:18] + shared[:40],
        9: [*shared[:107], ("bot", "no")],
    }
    conversations |= {
        10 + depth: shared[:depth] + [("bot", "other")] * 3
        for depth in range(0, 120, 17)
    }
    sizes = TrieSizeConfig(band=2, shard=50, crowded=60, stretch=3)
    assert rows(
        build_prefix_trie(table(spark, conversations), sizes=sizes)
    ) == reference_trie(conversations)


@pytest.mark.parametrize(
    "sizes",
    [
        TrieSizeConfig(),
        TrieSizeConfig(band=3, shard=40, crowded=20),
        TrieSizeConfig(band=1, shard=400),
    ],
)
def test_shard_and_band_sizes_do_not_affect_trie(spark, sizes):
    rng = random.Random(1)
    pool = [("user", "a"), ("user", "bb"), ("bot", "a"), ("use", "ra"), ("", "")]
    turn_lists = [
        rng.choices(pool, [8, 3, 1, 1, 1], k=rng.randrange(1, 11)) for _ in range(250)
    ]
    long_conv = rng.choices(pool, k=100)
    turn_lists += [turn_lists[0]] * 150 + [
        long_conv,
        long_conv,
        long_conv[:64],
        long_conv[:65],
        long_conv[:70] + pool,
        long_conv[:32] + long_conv[:32],
    ]
    conversations = dict(
        zip(rng.sample(range(-100, 2000), len(turn_lists)), turn_lists)
    )
    assert rows(
        build_prefix_trie(table(spark, conversations), sizes=sizes)
    ) == reference_trie(conversations)


def test_handles_nulls_ties_duplicates_edge_case_texts_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    records = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in enumerate(texts)
    ]
    records += [
        (3, 5, "user", ""),
        (3, None, None, "x"),
        (4, 0, "", "x"),
        (4, 1, "user", None),
        (None, 0, "user", "y"),
    ]
    records += [(5, 0, "bot", "z")] * 2
    turns_df = create_partitioned_df(
        spark,
        [(*record, 1, "x") for record in records],
        f"{TURNS_SCHEMA}, position long, hash string",
    )
    edge_cases = [("user", text or "") for text in texts]
    short = [("", "x"), ("user", "")]
    assert rows(build_prefix_trie(turns_df)) == reference_trie(
        {1: edge_cases, 2: edge_cases, 3: short, 4: short, 5: [("bot", "z")] * 2}
    )


def test_orders_tied_turns_deterministically_and_supports_token_weights(spark):
    records = [
        (1, 0, "user", "a", 10),
        (1, 0, "user", "b", None),
        (2, 0, "user", "b", None),
        (2, 0, "user", "a", 10),
    ]
    trie_df = build_prefix_trie(
        create_partitioned_df(spark, records, f"{TURNS_SCHEMA}, tokens int"),
        size_col="tokens",
    )
    assert rows(trie_df.filter("depth = 0"), "n_leaves", "saved_tokens") == [(1, 10)]


def test_empty_input_produces_no_root(spark):
    trie_df = build_prefix_trie(table(spark, {}))
    assert (tuple(trie_df.columns), trie_df.count()) == (NODE_COLUMNS, 0)
