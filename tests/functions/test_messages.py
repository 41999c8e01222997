"""All message bodies in these tests, including the malformed ones, are synthetic."""

import json

from pyspark.sql import functions as F

from tablework.functions.messages import (
    CORRUPT,
    EMPTY,
    READABLE,
    body_status,
    decode_body,
    encode_body,
)

COMPLETE_JSON_BODY = '{"n": 12, "text": "a \\"é\\" }", "inner": {"list": [1.5e3, null, true, {}]}}'.encode()


def is_json_object(body: bytes) -> bool:
    try:
        return isinstance(json.loads(body.decode()), dict)
    except ValueError:
        return False


def test_body_status_classifies_readable_empty_and_corrupt_bodies(evaluate):
    readable = [
        b"{}",
        b' \r\n{"a":\n1}\t',
        b'{"_seal": 5}',
        b'{"a":1,"a":2}',
        COMPLETE_JSON_BODY,
    ]
    not_single_object = [
        b" ",
        b"null",
        b"7",
        b"[{}]",
        b"{}{}",
        b"{},{}",
        b"{} x",
        b"{}]",
        b'{},{"_seal":"1"}',
    ]
    invalid_json = [
        b"{'a':1}",
        b"{a:1}",
        b'{"a":NaN}',
        b'{"a":01}',
        b'{"a":1,}',
        b'{"a":"\xff"}',
        b'{"a":"\n"}',
    ]
    assert set(evaluate(body_status, "binary", readable)) == {READABLE}
    assert set(evaluate(body_status, "binary", [b"", None])) == {EMPTY}
    assert set(evaluate(body_status, "binary", not_single_object + invalid_json)) == {
        CORRUPT
    }


def test_body_status_matches_strict_parser_on_truncation_and_missing_bytes(evaluate):
    bodies = [
        mutated
        for end in range(1, len(COMPLETE_JSON_BODY))
        for mutated in (
            COMPLETE_JSON_BODY[:end],
            COMPLETE_JSON_BODY[: end - 1] + COMPLETE_JSON_BODY[end:],
        )
    ]
    assert evaluate(body_status, "binary", bodies) == [
        READABLE if is_json_object(body) else CORRUPT for body in bodies
    ]


def test_invalid_field_does_not_affect_other_fields(evaluate):
    bodies = [
        b'{"n":"n/a","text":"x"}',
        b'{"n":3000000000,"text":"x"}',
        b'{"n":{"n":[1]},"text":"x"}',
    ]
    bodies += [b'{"N":1,"extra":2,"text":"x"}']
    decoded = evaluate(
        lambda body: decode_body(body, "n int, text string"),
        "binary",
        [*bodies, b'{"text":"x"', None],
    )
    assert decoded == [{"n": None, "text": "x"}] * len(bodies) + [None, None]


def test_encoded_body_is_single_line_and_omits_null_fields(evaluate):
    bodies = evaluate(
        lambda text: encode_body({"Id": F.lit(2**63 - 1), "text": text}),
        "string",
        ['é\n"😀', None],
    )
    assert [json.loads(body) for body in bodies] == [
        {"Id": 2**63 - 1, "text": 'é\n"😀'},
        {"Id": 2**63 - 1},
    ]
    assert "\n" not in bodies[0]
