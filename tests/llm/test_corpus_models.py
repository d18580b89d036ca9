"""Runs, text probabilities and token alignment against plain versions of their definitions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from rows import ODD, frame, sentence
from ticketflow.llm import alignment, context_tree, periodic_runs
from ticketflow.llm.queries import BYTE_LEVEL_FILE, PIECE_FILE, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            unit = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
            words += unit * rng.randint(1, 8) + [rng.choice("abcde") for _ in range(rng.randint(0, 6))]
        texts.append(rng.choice((" ", "\n", " \t")).join(words))
    rows = list(enumerate([*texts, *ODD, *texts[:3]]))
    found = periodic_runs.find_periodic_runs(frame(spark, rows))
    got = {row["doc_id"]: row for row in found.collect()}
    digests = {row["doc_id"]: row for row in periodic_runs.summarise_runs(found).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        want, gone = plain_runs(words) if len(words) < 2000 else [(0, len(words), 1)], set()
        assert [tuple(run) for run in got[doc_id]["runs"]] == want
        for start, length, period in want:
            gone.update(range(start + period, start + length))
        kept = " ".join(word for place, word in enumerate(words) if place not in gone)
        assert got[doc_id]["collapsed"] == kept
        row = digests[doc_id]
        best = min(want, key=lambda run: (-run[1] / run[0 + 2], run[0], run[2]), default=None)
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if best else None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in want)
        assert row["runs_sha256"] == sha256(listed.encode()).hexdigest()
        assert row["collapsed_sha256"] == sha256(kept.encode()).hexdigest()
    assert sum(len(row["runs"]) for row in got.values()) > 100


class PlainTree:
    """Context-tree weighting as it is defined, node by node."""

    def __init__(self, depth):
        self.depth, self.counts, self.memo = depth, defaultdict(lambda: [0, 0]), {}
        self.children = defaultdict(set)

    def learn(self, stream):
        for context, node, bit in self.decisions(stream):
            for length in range(self.depth + 1):
                self.counts[context[:length], node][bit] += 1
                if length:
                    self.children[context[: length - 1], node].add(context[:length])

    def decisions(self, stream):
        padded = bytes([10] * self.depth) + stream
        for place in range(len(stream)):
            context = padded[place : place + self.depth][::-1]
            node = 1
            for k in range(7, -1, -1):
                bit = stream[place] >> k & 1
                yield context, node, bit
                node = node << 1 | bit

    def own(self, key):
        zeros, ones = self.counts[key]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(self, key):
        if key not in self.memo:
            own = self.own(key)
            if len(key[0]) < self.depth:
                below = self.below(key)
                top = max(own, below)
                own = top + math.log(math.exp(own - top) + math.exp(below - top)) - math.log(2)
            self.memo[key] = own
        return self.memo[key]

    def below(self, key):
        return sum(self.weighted((child, key[1])) for child in self.children[key])

    def chance(self, context, node, bit, length=0):
        key = context[:length], node
        total = sum(self.counts[key])
        own = (self.counts[key][bit] + 0.5) / (total + 1)
        if length == self.depth or not sum(self.counts[context[: length + 1], node]):
            return own
        share = 1 / (1 + math.exp(min(self.below(key) - self.own(key), 700)))
        return share * own + (1 - share) * self.chance(context, node, bit, length + 1)


@pytest.mark.parametrize("depth", [2, 4])
def test_text_probabilities(spark, depth):
    rng = random.Random(4)
    texts = [sentence(rng, 0, 30) for _ in range(40)] + ["B c\td  É", "zz unseen Ω", *ODD[:4], *ODD[6:]]
    rows = list(enumerate(texts))
    scores = context_tree.score_texts(frame(spark, rows), F.col("doc_id") % 3 != 1, depth)
    got = {row["doc_id"]: row for row in scores.collect()}
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) for i, text in rows}
    streams = {i: (" ".join(words) + "\n").encode() for i, words in tokens.items()}
    counts, tree = Counter(), PlainTree(depth)
    for i in tokens:
        if i % 3 != 1:
            counts.update([*tokens[i], ""])
            tree.learn(streams[i])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, words in tokens.items():
        row, own = got[i], [*words, ""]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        want = sum(math.log10(tree.chance(*decision)) for decision in tree.decisions(streams[i]))
        assert row["score"] == pytest.approx(want, rel=1e-6)
        assert row["bits_per_byte"] == pytest.approx(-want * math.log2(10) / len(streams[i]), rel=1e-6)


def test_text_probabilities_add_up_to_one():
    """The chances of all 256 bytes after one context, seen or not, sum to one."""
    import numpy as np

    rng = np.random.default_rng(5)
    seen = np.unique(rng.integers(0, 2**40, 400) & 0x0707070707)
    for context in (seen[0] >> 8, 0x07070707, 0x41424344, 0x07424344):
        grams = np.unique(np.concatenate([seen, (context << 8) + np.arange(256)]))
        counts = np.where(np.isin(grams, seen), grams % 9, 0)
        trees = context_tree.weigh(grams, counts)
        import pyarrow as pa

        upper = context_tree.upper_nodes(pa.Table.from_batches([context_tree.node_sums(grams, trees)]))
        chances = 10 ** context_tree.log10_chances(grams, trees, upper)
        assert chances[grams >> 8 == context].sum() == pytest.approx(1)


def _plain_alignment(texts):
    model = tokenizers.Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_FILE))
    model.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))
    documents, holders = {}, defaultdict(set)
    for i, text in texts:
        whole = (" " + (text or "")).encode()
        found = model.encode(" " + (text or ""), add_special_tokens=False)
        ends_a, at = [], 0
        for place in found.ids:
            at += len(model.id_to_token(place))
            ends_a.append(at)
        ids_b, ends_b, spelt = pieces.encode(text or ""), [], b""
        for place in ids_b:
            piece = pieces.id_to_piece(place)
            spelt += bytes([int(piece[3:5], 16)]) if pieces.is_byte(place) else piece.replace("▁", " ").encode()
            ends_b.append(len(spelt))
        groups = []
        if text and spelt == whole and at == len(whole):
            start_a = start_b = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                a, b = ends_a.index(end) + 1, ends_b.index(end) + 1
                groups.append((found.ids[start_a:a], ids_b[start_b:b]))
                start_a, start_b = a, b
        documents[i] = groups
        for a, b in groups:
            for pair in ((x, y) for x in a for y in b):
                holders[pair].add(i)
    best = Counter()
    for (a, _), own in holders.items():
        best[a] = max(best[a], len(own))
    for i, groups in documents.items():
        links = [len(holders[x, y]) for a, b in groups for x in a for y in b]
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield i, (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                  sum(len(holders[x, y]) == best[x] for a, b in groups for x in a for y in b), sum(links),
                  sha256(listed.encode()).hexdigest() if groups else "")


def test_aligned_tokens(spark):
    rng = random.Random(6)
    odd = ["a▁b", "▁", " ", "  a  b ", "a \n b", "line\n\nline", "don't 12345 Größe", "<|endoftext|> </s> <s>", "日本語 の テキスト",
           "word　 x", "é  é", "x\x85 y", "naïve ½ ​ z", "a" * 500, "tail  ", "tail\n", "\ttab"]
    texts = [sentence(rng, 0, 40) for _ in range(60)] + odd + [text and text[:400] for text in ODD]
    texts += ["".join(rng.choice("aé \n\t▁1.'　日") for _ in range(rng.randint(1, 30))) for _ in range(300)]
    rows = list(enumerate(texts))
    with open(tokenizer_file(BYTE_LEVEL_FILE), encoding="utf-8") as first, open(tokenizer_file(PIECE_FILE), "rb") as second:
        found = alignment.align_tokens(frame(spark, rows), first.read(), second.read())
    got = {row["doc_id"]: tuple(row)[1:] for row in found.collect()}
    assert got == dict(_plain_alignment(rows))


def test_empty_tables(spark):
    nothing = frame(spark, [])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as first:
        with open(tokenizer_file(PIECE_FILE), "rb") as second:
            assert alignment.align_tokens(nothing, first.read(), second.read()).collect() == []
    assert context_tree.score_texts(nothing, F.lit(True)).collect() == []
    assert periodic_runs.find_periodic_runs(nothing).collect() == []


def test_rows_without_ids_or_with_repeated_ones(spark):
    rows = [(None, "a b a b a b a b"), (None, None), (1, "a b"), (1, "a b"), (1, "c")]
    assert sorted(len(row["runs"]) for row in periodic_runs.find_periodic_runs(frame(spark, rows)).collect()) == [0, 0, 0, 0, 1]
    scores = context_tree.score_texts(frame(spark, rows), F.lit(True)).collect()
    assert sorted(row["n_tokens"] for row in scores) == [1, 2, 3, 3, 9]
