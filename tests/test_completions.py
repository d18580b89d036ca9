"""Parsing stored model responses, checked against a plain-Python reading of the rules."""

from __future__ import annotations

import json
import math
import re

import pytest

from ticketflow.operators import completions as cp
from ticketflow.schemas import COMPLETIONS

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _loads(text):
    def reject(_):
        raise ValueError("non-standard constant")

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    return json.loads(text, parse_constant=reject, object_pairs_hook=no_dupes)


def python_parse(body):
    """The parse rules written out directly: returns (content, p_tok, c_tok, parsed, conf, category)."""
    try:
        value = _loads(body)
    except (ValueError, TypeError):
        value = None
    content = None
    if isinstance(value, dict):
        choices = value.get("choices")
        if isinstance(choices, list) and choices and isinstance(choices[0], dict):
            message = choices[0].get("message")
            if isinstance(message, dict) and isinstance(message.get("content"), str):
                content = message["content"]
    usage = value.get("usage") if isinstance(value, dict) else None
    usage = usage if isinstance(usage, dict) else {}

    def tok(name):
        v = usage.get(name)
        return int(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0

    if content is None:
        return None, tok("prompt_tokens"), tok("completion_tokens"), False, None, None
    s = content.strip(WS)
    if s.startswith("```"):
        s = s.strip("`")
        s = s[4:] if s.startswith("json") else s
        s = s.strip(WS)
    try:
        reply = _loads(s)
    except ValueError:
        reply = None
    if not isinstance(reply, dict):
        return content, tok("prompt_tokens"), tok("completion_tokens"), False, None, None
    c = reply.get("confidence")
    if c is None or c is False or c == "":
        conf = 0.0
    elif c is True:
        conf = 1.0
    elif isinstance(c, (int, float)):
        conf = float(c)
    elif isinstance(c, str) and DECIMAL.match(c.strip(WS)):
        conf = float(c.strip(WS))
    else:
        conf = None
    if conf is None:
        return content, tok("prompt_tokens"), tok("completion_tokens"), False, None, None
    cat = reply.get("category")
    cat = None if cat is None else (cat if isinstance(cat, str) else json.dumps(cat))
    return content, tok("prompt_tokens"), tok("completion_tokens"), True, conf, cat


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isinf(a) and a == b)
    return a == b


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_parse_matches_python_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    calls = spark.read.schema(COMPLETIONS).parquet(f"{folder}/completions.parquet")
    got = {
        r["call_id"]: r
        for r in cp.parse_completions(calls)
        .select("call_id", "body", "content", "prompt_tokens", "completion_tokens", "parsed", "confidence",
                "pred_category")
        .collect()
    }
    assert got
    mismatches = []
    for call_id, r in got.items():
        want = python_parse(r["body"])
        have = (r["content"], r["prompt_tokens"], r["completion_tokens"], r["parsed"], r["confidence"],
                r["pred_category"])
        if not all(_close(x, y) for x, y in zip(have, want)):
            mismatches.append((call_id, have, want))
    assert not mismatches, mismatches[:5]


# Made-up replies for the test, one per rule.
EDGE_REPLIES = [
    ('{"category": "Refund request", "confidence": 0.9}', True, 0.9),
    ('```json\n{"category": "Refund request", "confidence": 0.8}\n```', True, 0.8),
    ('```\n{"confidence": 0.5}\n```', True, 0.5),
    ('```JSON\n{"confidence": 0.5}\n```', False, None),
    ('``` json\n{"confidence": 0.5}\n```', False, None),
    ('Sure! {"confidence": 0.5}', False, None),
    ('{"confidence": 0.5} Thanks', False, None),
    ('{"confidence": 0.5} {"confidence": 0.6}', False, None),
    ("{'confidence': 0.5}", False, None),
    ('[{"confidence": 0.5}]', False, None),
    ('{"confidence": 0.5', False, None),
    ("", False, None),
    ("{}", True, 0.0),
    ('{"confidence": "0.9"}', True, 0.9),
    ('{"confidence": true}', True, 1.0),
    ('{"confidence": false}', True, 0.0),
    ('{"confidence": 85}', True, 85.0),
    ('{"confidence": 1e400}', False, None),
    ('{"confidence": "1e400"}', False, None),
    ('{"confidence": null}', True, 0.0),
    ('{"confidence": ""}', True, 0.0),
    ('{"confidence": "high"}', False, None),
    ('{"confidence": "NaN"}', False, None),
    ('{"confidence": NaN}', False, None),
    ('{"confidence": [0.5]}', False, None),
]


def test_reply_edge_cases(spark):
    rows = [
        (i, 1, "groq", "m", "zero_shot", json.dumps({"choices": [{"message": {"content": text}}]}), 10, 1, None, None)
        for i, (text, _, _) in enumerate(EDGE_REPLIES)
    ]
    calls = spark.createDataFrame(rows, COMPLETIONS)
    got = {r["call_id"]: r for r in cp.parse_predictions(calls).collect()}
    for i, (text, parsed, conf) in enumerate(EDGE_REPLIES):
        assert got[i]["parsed"] is parsed, text
        assert got[i]["confidence"] == conf, text


def test_body_edge_cases(spark):
    # Made-up response bodies for the test.
    bodies = [
        (1, '{"choices": [{"message": {"content": "{}"}}]}'),  # no usage: zero tokens
        (2, '{"choices": [{"message": {"content": "{}"}}], "usage": null}'),
        (3, '{"choices": [], "usage": {"prompt_tokens": 5, "completion_tokens": 6}}'),
        (4, "not json"),
        (5, None),
    ]
    rows = [(i, 1, "groq", "m", "zero_shot", b, 10, 1, None if b else "HTTP 500", None) for i, b in bodies]
    calls = spark.createDataFrame(rows, COMPLETIONS)
    got = {r["call_id"]: r for r in cp.unpack_completions(calls).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1]["prompt_tokens"], got[2]["prompt_tokens"]) == (0, 0)
    assert got[3]["content"] is None and got[3]["prompt_tokens"] == 5
    reasons = {r["call_id"]: r["reason"] for r in cp.quarantine_bad_completions(calls).collect()}
    assert reasons == {3: "bad_body", 4: "bad_body", 5: "call_failed"}
