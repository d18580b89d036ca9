"""Classifiers on made-up labelled texts: held-out accuracy, odd rows, missing labels and empty tables."""

from __future__ import annotations

import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rows import ODD, SCHEMA, frame, sentence
from ticketflow.llm import (byte_bpe, pii, quality_classifier, quality_rules, queries, secret_scan, simhash,
                            substring_dedup, toxicity)


@pytest.fixture(scope="module")
def labelled():
    """Good and poor texts: poor ones are shouted or hold an insult made up for the test."""
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(600):
        text, poor = sentence(rng, 30, 80), i % 3 == 0
        if poor:
            words = text.split()
            words[3::9] = ["zorkhead"] * len(words[3::9])
            text = " ".join(words).upper() + "!!"
        rows.append((i, text))
        labels.append((i, int(not poor), int(poor)))
    return rows + [(1000 + i, text) for i, text in enumerate(ODD)], labels


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(quality_classifier.score_quality, 1), (toxicity.score_toxicity, 2)])
def test_scores_order_held_out_texts(spark, labelled, score, label):
    rows, labels = labelled
    known = _labels(spark, [*labels[:400], (None, 1, 1), (5000, None, None), labels[0]])
    got = {r["doc_id"]: r["score"] for r in score(frame(spark, rows), known).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    right = [(got[row[0]] >= 0.5) == bool(row[label]) for row in labels[400:]]
    assert np.mean(right) > 0.95
    assert got[1000] == got[1001] == got[1002]
    none = {r["score"] for r in score(frame(spark, rows), known.limit(0)).collect()}
    assert none == {0.5}


def test_shared_counts_are_different_contexts_in_the_corpus(spark):
    rng = random.Random(12)
    rows = [(i, text) for i, text in enumerate([*(sentence(rng, 0, 40) for _ in range(60)), *ODD])]
    sample = spark.createDataFrame(rows[:20], "doc_id long, text string")
    vocabulary = toxicity.sample_vocabulary(sample)
    known = {word for _, text in rows[:20] for word in text.lower().split()}
    contexts = {word: set() for word in known}
    for _, text in rows:
        before = None
        for word in re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()):
            contexts.get(word, set()).add(before)
            before = word
    got = toxicity.shared_backoff(frame(spark, rows), vocabulary)
    places = {word: toxicity._placed_words(pa.array([word]), vocabulary)[2][0] for word in known}
    total = sum(map(len, contexts.values())) + 0.5 * (len(known) + 1)
    assert len(got) == len(known) + 1
    assert {word: got[place] for word, place in places.items()} == pytest.approx(
        {word: (len(own) + 0.5) / total for word, own in contexts.items()})


def test_rules_keep_good_texts(spark, labelled):
    rows, labels = labelled
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(frame(spark, rows), _labels(spark, labels[:400])).collect()}
    assert np.mean([got[i]["kept"] == bool(good) for i, good, _ in labels[400:]]) > 0.9
    assert all(not got[1000 + i]["kept"] for i in range(len(ODD)))
    kept = quality_rules.keep_good(frame(spark, rows), _labels(spark, labels[:400]))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]} and len(kept.columns) == 13


def test_trees_respect_directions():
    rng = np.random.default_rng(3)
    x = rng.random((2000, 2))
    noise = (x[:, 0] > 0.3) & (x[:, 0] < 0.5)
    trees = quality_rules.grow(x, ((x[:, 0] < 0.6) ^ noise).astype(int), np.array([-1, 0]))
    for other in (0.1, 0.5, 0.9):
        line = trees.probabilities(np.stack([np.linspace(0, 1, 300), np.full(300, other)], axis=1))
        assert (np.diff(line) <= 1e-12).all() and line[0] > line[-1] + 0.3


def test_empty_tables(spark):
    none, labels = spark.createDataFrame([], SCHEMA), _labels(spark, [])
    ranks = byte_bpe.read_ranks(queries.tokenizer_file(queries.RANK_FILE))
    for result in (quality_classifier.score_quality(none, labels), toxicity.score_toxicity(none, labels),
                   quality_rules.judge_quality(none, labels), simhash.group_near_duplicates(none),
                   substring_dedup.remove_repeated_passages(none), pii.find_personal_data(none),
                   secret_scan.scan_secrets(none), byte_bpe.encode_texts(none, ranks)):
        assert result.count() == 0


def test_pipeline_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    left, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, left = left, stage(spark, left, odd_dir)
        assert left.count() <= before.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert left.columns == columns, name
    assert 0.5 * docs.count() < left.count() < docs.count()


def test_query_scores_ignore_held_out_labels_and_row_order(spark, labelled, tmp_path):
    rows, labels = labelled
    fold = lambda doc_id, folds: crc32(str(doc_id).encode()) % folds
    got = []
    for place, (own, flip) in enumerate((((rows, labels), False), ((rows[::-1], labels[::-1]), True))):
        folder = f"{tmp_path}/{place}"
        frame(spark, own[0]).repartition(1 + 4 * place).write.parquet(f"{folder}/documents.parquet")
        known = [(i, good ^ (flip and fold(i, 5) == 0), toxic ^ (flip and fold(i, 4) == 2)) for i, good, toxic in own[1]]
        _labels(spark, known).write.parquet(f"{folder}/labels.parquet")
        got.append([sorted(map(tuple, query(spark, folder).collect())) for query in (queries.document_quality, queries.document_toxicity)])
    assert got[0] == got[1]
    for found, folds, held in zip(got[0], (5, 4), (0, 2)):
        assert all(out == (fold(i, folds) == held) and guess == (score >= 0.3) for i, out, score, guess in found)
