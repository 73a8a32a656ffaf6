"""Test text statistics against reference counts, and both quality models on held-out documents."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from airshed.llm.decision_list import SequentialCovering
from airshed.llm.quality_classifier import score_quality
from airshed.llm.quality_rules import drop_low_quality, classify_quality
from airshed.llm.text_statistics import text_statistics
from airshed.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_counts_reference(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_mixed_quality_corpus(n_docs: int) -> list[tuple[int, str, int]]:
    """Build (ID, text, label) rows. Every fifth text is symbol-heavy, every seventh uppercase."""
    rng, rows = Random(1), []
    for doc_id in range(n_docs):
        text = (" ### " if doc_id % 5 == 0 else " ").join(
            generate_words(rng, rng.randint(12, 90))
        )
        text = text.upper() if doc_id % 7 == 0 else text.capitalize()
        rows.append((doc_id, text, int(doc_id % 5 > 0 and doc_id % 7 > 0)))
    return rows


def test_text_statistics_match_reference_counts(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "<# "], k=n)) for n in range(0, 150, 3)
    ]
    long_text = " ".join(generate_words(rng, 20_000) * 2)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                long_text,
                "a\n \na\n \na\r\n",
                "a a a a a a",
            ]
        )
    )
    rows += [(None, "no id"), rows[4]]

    statistics = text_statistics(make_documents_df(spark, rows)).where(
        "n_repeat_words >= 0"
    )

    expected = [(doc_id, *compute_counts_reference(text)) for doc_id, text in rows]
    assert_same_rows(statistics.select("doc_id", *COUNT_COLUMNS), expected)


def test_sequential_covering_learns_conjunction_from_noisy_labels(spark):
    x, y, noise = (pmod(xxhash64("id", lit(seed)), 100) for seed in range(3))
    true_label = (col("x") > 60) & (col("y") <= 30) | (col("y") > 90)
    examples = materialize(
        spark.range(6000)
        .select(
            col("id").alias("doc_id"),
            x.alias("x"),
            y.alias("y"),
            (noise < 2).alias("flip"),
        )
        .withColumn("positive", true_label != col("flip"))
    ).rows

    model = SequentialCovering(min_support=20).fit(
        examples.where("doc_id < 4000"), ["x", "y"]
    )

    assert {
        c.feature for c in model.rules[0].conditions + model.rules[1].conditions
    } == {*"xy"}
    assert model.sql().startswith(f"CASE WHEN {model.rules[0]} THEN")
    held_out = examples.where("doc_id >= 4000")
    assert (
        held_out.where(model.first_match().isNotNull() != true_label).count()
        < 0.03 * 2000
    )


def test_learned_rules_classify_unlabelled_documents_without_python_udfs(spark, capsys):
    corpus = make_mixed_quality_corpus(400)
    docs = make_documents_df(
        spark, [row[:2] for row in corpus] + [(None, None), (-1, "too short")]
    )
    labels = [(doc_id, label) for doc_id, _, label in corpus[:250]]

    predictions = classify_quality(
        docs, make_labels_df(spark, [*labels, labels[0], (None, 1), (300, None)])
    )

    expected = [(doc_id, False, bool(label)) for doc_id, _, label in corpus]
    expected += [(None, True, False), (-1, True, False)]
    assert_same_rows(predictions.select("doc_id", "base_failed", "kept"), expected)
    assert predictions.where(
        "NOT kept AND NOT base_failed AND rejected_by IS NULL"
    ).isEmpty()
    text_statistics(docs).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_only_fixed_rules_apply_without_labels(spark):
    words = generate_words(Random(2), 45)
    at_threshold, above_threshold = (" ".join(words[:n] + words[:5]) for n in (45, 44))
    docs = make_documents_df(
        spark, [(1, at_threshold), (1, at_threshold), (2, above_threshold), (3, None)]
    )
    assert_same_rows(
        drop_low_quality(docs, make_labels_df(spark, [])), docs.where("doc_id = 1")
    )


def test_host_score_adjustment_is_weighted_by_evidence(spark):
    corpus = make_mixed_quality_corpus(700)
    shared_text = corpus[1][1]
    rows = [row[:2] for row in corpus] + [
        (1001, shared_text),
        (1002, shared_text),
        (1003, shared_text),
    ]
    rows += [(1004, corpus[0][1]), (None, None), (None, None)]
    host_cases = (
        "doc_id % 5 = 0 OR doc_id = 1001 THEN 'spam' WHEN doc_id > 1002 THEN 'sparse'"
    )
    host = expr(
        f"CASE WHEN {host_cases} WHEN doc_id >= 0 THEN concat('good', doc_id % 4) END"
    )
    labels = make_labels_df(
        spark, [(doc_id, label) for doc_id, _, label in corpus[:400]] + [(500, None)]
    )

    scored = score_quality(
        make_documents_df(spark, rows), labels, host, col("doc_id") % 2
    ).collect()

    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows)
    assert all(by_id[doc_id].kept == label for doc_id, _, label in corpus[400:])
    spam, good, sparse = (by_id[doc_id] for doc_id in (1001, 1002, 1003))
    assert spam.text_score == good.text_score and spam.score < sparse.score < good.score
    assert spam.host_rate < 0.05 and 0.5 < sparse.host_rate < good.host_rate
    assert (by_id[None].host, by_id[None].path, by_id[None].kept) == ("", "", False)


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, "x" * 70_000)])
    scored = score_quality(docs, make_labels_df(spark, []), lit("host"), lit(None))
    assert_same_rows(scored.select("score", "kept"), [(0.5, True)] * 2)
