"""Test language identification on held-out texts, and its models against a reference Kneser-Ney implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from showtally.llm import kneser_ney
from showtally.llm.language_id import identify_language, train_language_models
from showtally.llm.sampling import sample_texts
from tests.llm.corpus import documents, create_partitioned_df, generate_text
from tests.support import rows

KNOWN_LANGUAGES = ("ka", "lu", "vo")
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(1)
    texts = [
        (generate_text(rng, rng.randint(10, 200), language), language)
        for language in KNOWN_LANGUAGES
        for _ in range(100)
    ]
    edge_cases = [
        (None, "ka"),
        ("123", "digits"),
        (generate_text(rng, 99, "qi"), None),
        *[texts[0]] * 150,
    ]
    return train_language_models(
        create_partitioned_df(spark, texts + edge_cases, LABELLED_SCHEMA)
    )


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    next_counts = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    n1, n2 = (sum(count == freq for count in counts.values()) for freq in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.95)
    if not next_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(next_counts) * lower_order_prob
    ) / sum(next_counts)


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    rng = random.Random(2)
    train_texts = [generate_text(rng, 80, "lu") for _ in range(3)]
    test_text = "Berön 12, STÄwal… xq dorf"
    trained_models = train_language_models(
        create_partitioned_df(
            spark, [(text, "lu") for text in train_texts], LABELLED_SCHEMA
        )
    )
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text, 4))
    ngrams = extract_ngrams(test_text, 4)
    expected = sum(
        -math.log2(reference_probability(counts, ngram)) for ngram in ngrams
    ) / len(ngrams)
    predictions_df = identify_language(documents(spark, [test_text]), trained_models)
    assert rows(predictions_df, "cross_entropy", "n_scored", "rejected") == [
        (pytest.approx(expected), len(ngrams), False)
    ]


@pytest.mark.parametrize("context", [" ka", "rim", "zzz"])
def test_conditional_probabilities_sum_to_one(models, context):
    next_chars = np.arange(kneser_ney.ALPHABET_SIZE)
    ngrams = np.column_stack(
        [*(np.full_like(next_chars, ord(char)) for char in context), next_chars]
    ).astype(np.uint32)
    assert np.exp2(-kneser_ney.compute_surprisals(models.models, ngrams)).sum(
        axis=1
    ) == pytest.approx(1)


def test_classifies_held_out_texts_and_rejects_only_unknown_language(spark, models):
    rng = random.Random(3)
    texts = [
        (generate_text(rng, rng.randint(3, 300), language), language)
        for language in KNOWN_LANGUAGES
        for _ in range(100)
    ]
    texts += [
        (generate_text(rng, 500_000), "ka"),
        *((generate_text(rng, rng.randint(20, 300), "qi"), "qi") for _ in range(50)),
    ]
    predictions = (
        identify_language(create_partitioned_df(spark, texts, LABELLED_SCHEMA), models)
        .drop("text")
        .collect()
    )
    assert models.languages == list(KNOWN_LANGUAGES)
    assert all(
        row.lang_pred == row.lang and row.score > 0.5
        for row in predictions
        if row.lang in KNOWN_LANGUAGES
    )
    assert all(
        row.rejected == (row.lang == "qi") == (row.score < 0.5)
        and row.lang_pred in KNOWN_LANGUAGES
        for row in predictions
    )


def test_long_text_prediction_is_not_biased_toward_prefix(spark, models):
    rng = random.Random(4)
    mixed_text = (
        generate_text(rng, 20_000, "ka") + " " + generate_text(rng, 60_000, "vo")
    )
    assert rows(
        identify_language(documents(spark, [mixed_text]), models), "lang_pred"
    ) == [("vo",)]


def test_handles_texts_without_letters_duplicates_and_column_collisions(spark, models):
    texts = [None, "", " \n", "12 + 3 = 15!", "́", "kari", "kari"]
    docs_df = create_partitioned_df(
        spark,
        [(text, "stale", 1) for text in texts],
        "text string, SCORE string, other int",
    )
    predictions_df = identify_language(docs_df, models)
    assert (
        rows(
            predictions_df.filter("lang_pred = 'und'"),
            "score",
            "rejected",
            "cross_entropy",
        )
        == [(0.0, True, None)] * 5
    )
    assert (
        rows(predictions_df.filter("NOT rejected"), "text", "other", "lang_pred")
        == [("kari", 1, "ka")] * 2
    )
    assert rows(identify_language(documents(spark, []), models)) == []


def test_ties_break_alphabetically_and_empty_models_reject_only_texts_without_letters(
    spark,
):
    tied_models = train_language_models(
        create_partitioned_df(
            spark, [("kari mo", "b"), ("kari mo", "a")], LABELLED_SCHEMA
        )
    )
    empty_models = train_language_models(
        create_partitioned_df(spark, [], LABELLED_SCHEMA)
    )
    docs_df = documents(spark, ["kari", "7"])
    assert rows(identify_language(docs_df, tied_models), "lang_pred") == [
        ("a",),
        ("und",),
    ]
    assert rows(
        identify_language(docs_df, empty_models), "doc_id", "lang_pred", "rejected"
    ) == [(0, "und", False), (1, "und", True)]


def test_sample_contains_distinct_texts_with_lowest_hashes_per_label(spark):
    texts_df = spark.range(9000).selectExpr(
        "IF(id < 3, 'rare', 'common') AS label", "string(least(id, 6000)) AS text"
    )
    lowest_hash_df = (
        texts_df.filter("label = 'common'")
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(10)
    )
    assert rows(sample_texts(texts_df, 10), "label", "text") == rows(lowest_hash_df) + [
        ("rare", text) for text in "012"
    ]


def test_model_retains_all_sampled_ngrams(spark):
    rng = random.Random(5)
    texts = [
        "".join(map(chr, rng.choices(range(0x4E00, 0x5E00), k=90_000)))
        for _ in range(3)
    ]
    (model,) = train_language_models(
        create_partitioned_df(spark, [(text, "han") for text in texts], LABELLED_SCHEMA)
    ).models
    assert (
        len(model[-1].grams)
        == len({ngram for text in texts for ngram in extract_ngrams(text, 4)})
        > 250_000
    )


def test_distinguishes_300_languages(spark):
    texts_df = create_partitioned_df(
        spark, [(chr(0x4E00 + i) * 9, f"l{i}") for i in range(300)], LABELLED_SCHEMA
    )
    predictions = rows(
        identify_language(texts_df, train_language_models(texts_df)),
        "lang",
        "lang_pred",
    )
    assert len(predictions) == 300 and all(
        label == predicted for label, predicted in predictions
    )
