"""Operators with one right answer, against plain versions of their rules on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
import xxhash

from rows import ODD, frame, sentence
from ticketflow.llm import (byte_bpe, corpus_counts, decontamination, pii, quality_rules, secret_scan, simhash,
                            substring_dedup, token_counts)
from ticketflow.llm.queries import PIECE_FILE, RANK_FILE, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def numbered(texts):
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def passages():
    """Texts made of shared and own passages, with copies and odd rows."""
    rng = random.Random(5)
    shared = [sentence(rng, 15, 60) for _ in range(8)]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.5 else sentence(rng, 0, 40) for _ in range(rng.randint(1, 5)))
             for _ in range(150)]
    return numbered([*texts, *texts[:5], *ODD, *ODD])


@pytest.mark.parametrize("frequent", [0, 5, substring_dedup.FREQUENT])
def test_repeated_passages_go(spark, passages, frequent):
    seen, want = set(), {}
    for doc_id, text in passages:
        words, gone = WORD.findall(text or ""), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        want[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = substring_dedup.remove_repeated_passages(frame(spark, passages), frequent=frequent).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert sum(r["n_removed"] for r in got) > 1000


def test_a_phrase_in_ever_different_surroundings_is_spread_over_buckets(monkeypatch):
    """The phrase holds the minimiser of most windows; its windows must not all meet in one bucket."""
    monkeypatch.setattr(substring_dedup, "block_numbers", itertools.count)
    phrases = (" ".join(f"{sign}{i}" for i in range(5)) for sign in itertools.count())
    window = substring_dedup.WINDOW
    phrase = min(itertools.islice(phrases, 500), key=lambda text: substring_dedup.hash_runs(
        substring_dedup.hash_words(substring_dedup.split_words(pa.array([text]))), 5)[0])
    texts = [" ".join([*(f"a{i}x{k}" for k in range(15)), phrase, *(f"b{i}x{k}" for k in range(15))]) for i in range(300)]
    rows = pa.record_batch({"doc_id": range(300), "id": range(300), "digest": range(300), "text": texts})
    block = next(substring_dedup.gather(iter([rows]), window))
    documents = corpus_counts.unpacked(block.column("documents")[0])
    found = block.column("minimisers")[0].values
    shared = pa.table({"key": found.field("key"), "total": found.field("amount")})
    largest = [Counter(substring_dedup._super_kmers(documents, shared, window, frequent).column("bucket").to_pylist()).most_common(1)[0][1]
               for frequent in (1000, 100)]
    assert largest[0] >= 300 and largest[1] < 5


def test_repeated_passages_go_when_ids_repeat(spark):
    """Texts under one id count as documents of their own, one after the other; a whole repeated row counts once."""
    rng = random.Random(8)
    shared, own = sentence(rng, 30, 30), [sentence(rng, 25, 25) for _ in range(3)]
    rows = [(1, shared), (5, f"{own[0]} {shared}"), (5, f"{shared} {own[1]}"), (7, f"{own[2]} {shared}"), (7, f"{own[2]} {shared}"),
            (9, own[2]), (9, own[1]), (None, own[0])]
    got = sorted(((r["doc_id"], r["n_words"], r["n_removed"]) for r in
                  substring_dedup.remove_repeated_passages(frame(spark, rows)).collect()), key=str)
    assert got == sorted([(1, 30, 0), (5, 55, 55), (5, 55, 30), (7, 55, 30), (7, 55, 30), (9, 25, 25), (9, 25, 25), (None, 25, 0)],
                         key=str)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 100, 200) for _ in range(30)]
    texts += [t + " " + rng.choice(("ba", "co")) for t in texts[:20] for _ in range(3)] + texts[:3] + ODD
    rows = numbered(texts)
    prints = [_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"])
           for r in simhash.group_near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (format(prints[i], "016x"), group[i]) for i in range(len(rows))}
    kept = simhash.drop_near_duplicates(frame(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and len(kept.columns) == 13


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 100, 200) for _ in range(4))
    rows = [(None, a), (None, a), (None, a.replace("b", "B")), (5, b), (5, b), (5, b.replace("b", "B")),
            (6, b), (None, b), (5, c), (7, d), (None, None), (None, "")]
    kept = simhash.drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in kept) == sorted(
        [(0, a.lower()), (5, b.lower()), (5, c.lower()), (7, d.lower()), (0, "")])


def test_leaks_with_substituted_words_are_found(spark):
    rng = random.Random(7)
    items = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(30))) for i in range(6)] + [(6, "too short"), (7, None)]
    changed = items[0][1].split()
    changed[4::7] = ["other"] * len(changed[4::7])
    half = items[1][1].split()
    half[::2] = ["other"] * len(half[::2])
    texts = [f"before {items[2][1].upper()}!! after", " ".join(changed), " ".join(half), "too short", *ODD,
             sentence(rng, 100, 100), f"{items[2][1]} {items[3][1]}"]
    documents, benchmark = frame(spark, numbered(texts)), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents, benchmark).collect()}
    last = len(texts) - 1
    assert got == {(0, 2), (1, 0), (last, 2), (last, 3)}
    left = decontamination.remove_leaks(documents, benchmark)
    assert {r["doc_id"] for r in left.collect()} == set(range(len(texts))) - {0, 1, last}
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_go_whatever_their_ids(spark):
    item = " ".join(f"w{i}" for i in range(30))
    rows = [(None, f"a {item}"), (None, f"a {item}"), (None, "clean"), (None, None), (1, f"b {item}"), (1, "clean too"), (1, None)]
    left = decontamination.remove_leaks(frame(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(None, "clean"), (None, None), (1, "clean too"), (1, None)}
    assert left.count() == 4 and len(left.columns) == 13


def test_masks_find_any_two_substitutions_in_a_stretch():
    for a in range(decontamination.STRETCH):
        for b in range(a):
            assert any(all(used == "0" or start + k not in (a, b) for k, used in enumerate(mask))
                       for mask in decontamination.MASKS for start in range(decontamination.STRETCH - len(mask) + 1))


def test_token_ids_equal_the_reference_encoder(spark, passages):
    ranks = byte_bpe.read_ranks(tokenizer_file(RANK_FILE))
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = numbered(["it's 12  apples \n\n don't", "a  b", "a  b", " lead", "trail ", *[t for _, t in passages[-30:]]])
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_texts(frame(spark, rows), ranks).collect()}
    assert got == {i: encoder.encode_ordinary(text or "") for i, text in rows}
    codec = byte_bpe.ByteBpe(ranks)
    texts = byte_bpe.pa.array([text for _, text in rows])
    assert codec.decode(codec.encode(texts)).to_pylist() == [(text or "").encode() for _, text in rows]


def test_token_counts_equal_a_search_of_all_segmentations(spark):
    scores = {"▁": -3.0131, "▁a": -2.0377, "a": -2.5713, "b": -2.7191, "ab": -3.1137, "ba": -3.5371, "▁ab": -4.5719, "bab": -4.1373}

    def best(word):
        if not word:
            return 0.0, 0
        found = [(scores[word[:n]] + s, c + 1) for n in range(1, len(word) + 1) if word[:n] in scores for s, c in [best(word[n:])]]
        return max(found, key=lambda x: x[0])

    words = ["".join("ab"[i >> k & 1] for k in range(n)) for n in range(1, 8) for i in range(2**n)]
    got = token_counts.count_sorted([token_counts.MARK + w for w in sorted(words)], scores)
    assert got == [best(token_counts.MARK + w)[1] for w in sorted(words)]
    assert token_counts.count_sorted(["▁é"], scores) == [3]
    with open(tokenizer_file(PIECE_FILE), "rb") as model:
        table = token_counts.read_scores(model.read())
    rows = numbered(["the the cat", *ODD])
    counts = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(frame(spark, rows), table).collect()}
    assert counts[0][0] == 3 and counts[1] == counts[2] == counts[3] == (0, 0)
    assert counts[6] == (3000, 3000 * token_counts.count_sorted(["▁same"], table)[0])


def test_learned_piece_scores_equal_counts_over_all_words(spark, passages):
    letters = {letter for _, text in passages for letter in text or ""}
    pieces = sorted({"▁", "▁ba", "▁co", "ra", "lo.", "▁bara", "same", "▁sa", "me", *letters} - {"x", " "})
    given = want = {piece: -3.0 - 0.0137 * i for i, piece in enumerate(pieces)}

    def best(word, scores):
        """The score and the pieces of the best segmentation; of equal ones, that with the longest last piece."""
        found = [(0.0, [])]
        for end in range(1, len(word) + 1):
            own = [(found[i][0] + scores[word[i:end]], i) for i in range(end) if word[i:end] in scores]
            score, start = max(own, key=lambda x: (x[0], -x[1])) if own else (
                found[-1][0] + token_counts.BYTE_SCORE * len(word[end - 1].encode()), end - 1)
            found.append((score, [*found[start][1], word[start:end]]))
        return found[-1][1]

    words = Counter(word for _, text in passages for word in WORD.findall(text or "") if len(word) < 1000)
    for _ in range(2):
        used = Counter()
        for word, amount in words.items():
            for piece in best(token_counts.MARK + word, want):
                used[piece] += amount
        # The long words made of the letter x alone, which is no piece, use the word mark only.
        used["▁"] += sum(len(word) >= 1000 for _, text in passages for word in WORD.findall(text or ""))
        total = sum(used[piece] for piece in pieces) + len(pieces)
        want = {piece: math.log((used[piece] + 1) / total) for piece in pieces}
    got = token_counts.learn_scores(frame(spark, passages), given, rounds=2)
    assert got == pytest.approx(want)
    assert token_counts.learn_scores(frame(spark, []), given, rounds=1) == pytest.approx({p: -math.log(len(pieces)) for p in pieces})


def test_document_statistics():
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a ", "b", "é", "\n", " ", "|", "a b c d e ", "x y\n"]) for _ in range(rng.randint(0, 40)))
             for _ in range(500)] + ODD
    for text, got in zip(texts, quality_rules.statistics(quality_rules.pa.array(texts))[0].tolist()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(repeated)]


def _matches(pattern, kind, text, good, flags=0):
    return [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, flags) if good(m)]


def test_formats_equal_plain_expressions():
    """Strings built from made-up fragments of addresses, numbers and credentials."""
    rng, keywords = random.Random(9), secret_scan.automaton()
    digits = lambda m: re.sub(r"\D", "", m[0])
    pieces = ["a@", "b.c", "1", "23", ".", "4.5.6.7", "+1", "(", " ", "-", "411111111111", "@", "_", "é", "0000 ", "5 ",
              "password", "Secret", "api_key", "APIKEY", "=", ":", '"', "AKIA", "ABCDEFGH1234", "abcdef0123456789", "İ", "K"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        want = _matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "email", text, bool)
        want += _matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "ip", text, lambda m: max(map(int, m[0].split("."))) <= 255)
        want += _matches(r"[0-9]([\x20-]?[0-9])+", "card", text, lambda m: 12 <= len(digits(m)) <= 19 and pii.luhn(digits(m)))
        want += _matches(r"\+[0-9][\x20().0-9-]+[0-9]", "phone", text, lambda m: 9 <= len(digits(m)) <= 15)
        assert sorted(pii.find_formats(text)) == sorted(want)
        want = _matches(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "assign",
                        text, lambda m: len(m[2]) >= 6, re.I | re.A)
        want += _matches(r"AKIA[A-Z0-9]+", "access", text, lambda m: len(m[0]) >= 20)
        want += _matches(r"[0-9a-f]+", "hex", text, lambda m: len(m[0]) >= 24)
        assert sorted(secret_scan.find_secrets(text, keywords)) == sorted(want)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_patterns_of_known_identifiers_find_new_ones(spark):
    """Made-up phone numbers after 'reach me' make what else follows it personal; prices after 'it costs' are not."""
    texts = [f"please reach me +1 (415) 555-{1000 + i} today" for i in range(12)]
    texts += ["so reach me x415-99b now", "well it costs 415-99b now", *[f"see it costs {i}5 dollars" for i in range(9)], *ODD]
    got = {r["doc_id"]: r for r in pii.find_personal_data(frame(spark, numbered(texts))).collect()}
    assert got[12]["spans"] == "context:12:20" and got[0]["spans"] == "phone:16:33" and got[0]["n_phone"] == 1
    assert all(got[i]["spans"] == "" for i in range(13, len(texts)))


def test_patterns_reach_over_brackets_and_stop_at_lines(spark):
    """Made-up phone numbers make what else follows 'reach me' or the label 'Phone:' personal."""
    texts = [f"please reach me +1 (415) 555-{1000 + i} today" for i in range(20)]
    texts += [f"{chr(97 + i)} name\nPhone: +1 (415) 555-{2000 + i}" for i in range(12)]
    texts += ["so reach me (x415-99b) now", 'or reach me "x415-99c"', "reach me\nx415-99d", "Phone: x415-99e",
              "other words\nPhone: <x415-99f>", "the Phone: x415-99g", f"reach me{' ' * 500}x415-99h", "x415-99i"]
    got = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(frame(spark, numbered(texts))).collect()}
    assert [got[i] for i in range(32, len(texts))] == [
        "context:13:21", "context:13:21", "context:9:17", "context:7:15", "context:20:28", "", "context:508:516", ""]
    assert pii.patterns_before("mail,", 5) == [] and pii.patterns_before("one (", 5) == ["one"]


def test_patterns_are_learned_from_one_another_to_the_end(spark):
    """Each step's patterns are known only by the made-up identifiers that the step before introduces."""
    values = [[f"+1 (415) 555-{1000 + i}" for i in range(5)], *[[f"m{step}-{i}b" for i in range(5)] for step in range(1, 8)]]
    texts = [f"so step{'abcdefg'[step]} way{'abcde'[i]} {value}" for step in range(7) for i in range(5)
             for value in [*values[step], values[step + 1][i]]]
    got = pii.find_personal_data(frame(spark, numbered(texts))).collect()
    assert len(got) == len(texts) and all(r["spans"] for r in got)


def test_checksums_and_redaction(spark):
    """The token is made up; its last six characters are the right checksum."""
    body = "abcDEF0123456789abcDEF01234567"
    good, bad = f"ghp_{body}{secret_scan.checksum(body)}", f"ghp_{body}000000"
    rows = numbered([f"key {good}.", f"key {bad}.", "the password = hunter2x, ok", *ODD])
    got = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(frame(spark, rows)).collect()}
    assert got[0] == "github:4:44" and got[1] == "" and got[2] == "assign:4:23"
    left = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(frame(spark, rows)).collect()}
    assert left[0] == "key [secret]." and left[2] == "the [secret], ok" and [left[i + 3] for i in range(len(ODD))] == ODD


def test_personal_data_in_one_long_log(spark):
    """A made-up log of a hundred thousand lines gives each line's spans, moved to its place, without taking ever longer."""
    line = "2026-02-01 client 10.0.7.9 mailed ann@mail.example as user u77x\n"
    short, long = (pii.find_personal_data(frame(spark, [(1, line * times)])).first() for times in (1, 100_000))
    own = [(kind, int(start), int(end)) for kind, start, end in (span.split(":") for span in short["spans"].split(","))]
    assert len(own) == 2 and long["n_ip"] == long["n_email"] == 100_000
    spans = long["spans"].split(",")
    base = [span for span in spans if not span.startswith("context")]
    assert base == [f"{kind}:{start + at}:{end + at}" for at in range(0, 100_000 * len(line), len(line)) for kind, start, end in own]
