"""Plain-Python statements of the message rules, used as test oracles.

Every function here works on Python values, row by row, with the standard
``json`` module, independent of the Spark expressions under test.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

INT_TEXT = re.compile(r"-?[0-9]+")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Obj(list):
    """A decoded JSON object as its (name, value) pairs."""


class Num:
    def __init__(self, text: str, is_float: bool):
        self.text = text
        self.is_float = is_float

    @property
    def form(self) -> str:
        if not self.is_float:
            return "integer"
        return "exponent" if ("e" in self.text or "E" in self.text) else "fraction"

    def truncated(self) -> int:
        if not self.is_float:
            return int(self.text)
        value = Decimal(self.text)
        if not value.is_finite():
            return LONG_MAX + 1
        return int(value)  # int() of a Decimal truncates toward zero


def _constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(
    object_pairs_hook=Obj,
    parse_int=lambda s: Num(s, False),
    parse_float=lambda s: Num(s, True),
    parse_constant=_constant,
    strict=True,
)


def body_text(raw: bytes | None) -> str | None:
    if raw is None:
        return None
    return bytes(raw).decode("utf-8", errors="replace")


def first_object(text: str | None) -> dict | None:
    """The first JSON object at the start of the text (after whitespace), last field wins."""
    if text is None:
        return None
    i = 0
    while i < len(text) and text[i] in " \t\n\r":
        i += 1
    if i >= len(text) or text[i] != "{":
        return None
    try:
        obj, _ = _DECODER.raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    out = {}
    for k, v in obj:
        out.pop(k, None)
        out[k] = v
    return out


def kind_of(v, present: bool) -> str:
    if not present:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Num):
        return v.form
    if isinstance(v, str):
        return "string"
    if isinstance(v, Obj):
        return "object"
    return "array"


def _json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return v.text
    return v


def _lenient_long(v):
    """(error, value) of a lenient 64-bit integer field."""
    kind = kind_of(v, True)
    if kind in ("boolean", "object", "array"):
        return "bad_type", None
    if kind == "string":
        if not INT_TEXT.fullmatch(v):
            return "bad_type", None
        value = int(v)
    else:
        value = v.truncated()
    if value < LONG_MIN or value > LONG_MAX:
        return "out_of_range", None
    return None, value


def decode_closed(raw, required: list[str], text_fields: list[str]):
    """Closed-schema lenient decoder: (error, values dict, forms dict)."""
    obj = first_object(body_text(raw))
    if obj is None:
        return "malformed", None, None
    return checked(obj, required, text_fields)


def checked(obj: dict, required: list[str], text_fields: list[str]):
    """The same for a decoded object."""
    if set(obj) - set(required) - set(text_fields):
        return "unknown_field", None, None
    if any(obj.get(k) is None for k in required):
        return "missing_required", None, None
    results = {k: _lenient_long(obj[k]) for k in required}
    bad_text = any(isinstance(obj.get(k), (Obj, list)) and not isinstance(obj.get(k), str) for k in text_fields)
    if any(e == "bad_type" for e, _ in results.values()) or bad_text:
        return "bad_type", None, None
    if any(e == "out_of_range" for e, _ in results.values()):
        return "out_of_range", None, None
    values = {k: v for k, (_, v) in results.items()}
    for k in text_fields:
        values[k] = _json_text(obj.get(k))
    forms = {k: kind_of(obj[k], True) for k in required}
    return None, values, forms


def decode_update(raw):
    return decode_closed(raw, ["number"], ["guid"])


def decode_request(raw):
    return decode_closed(raw, ["num1", "num2"], ["corr_id", "timestamp"])


def decode_sum(raw):
    obj = first_object(body_text(raw))
    if obj is None:
        return "malformed", None
    if obj.get("num1") is None or obj.get("num2") is None:
        return "missing_required", None
    n1, n2, cid = obj["num1"], obj["num2"], obj.get("corr_id")
    if not all(isinstance(n, Num) and not n.is_float for n in (n1, n2)):
        return "bad_type", None
    if cid is not None and not isinstance(cid, str):
        return "bad_type", None
    a, b = int(n1.text), int(n2.text)
    if not (INT_MIN <= a <= INT_MAX and INT_MIN <= b <= INT_MAX):
        return "out_of_range", None
    return None, {"num1": a, "num2": b, "corr_id": cid}


def wrap(value: int, bits: int) -> int:
    span = 1 << bits
    value %= span
    return value - span if value >= span // 2 else value


def enriched_reply(result, number, corr_id, guid) -> str:
    return json.dumps(
        {"result": result, "number": number, "corr_id": corr_id, "guid": guid},
        ensure_ascii=False,
        separators=(",", ":"),
    )


def sum_reply(corr_id, result) -> str:
    return json.dumps({"corr_id": corr_id, "result": result}, ensure_ascii=False, separators=(",", ":"))


def enrich(updates, requests):
    """Replay updates and requests of all keys in sequence order with a dict.

    ``updates``: iterable of (arrived_at, partition, offset, number, guid);
    ``requests``: iterable of (arrived_at, delivery_id, num1, num2, corr_id).
    Returns {delivery_id: (hit, guid, reply text)}.
    """
    events = [((u[0], 0, u[1], u[2]), "u", u) for u in updates]
    events += [((r[0], 1, 0, r[1]), "r", r) for r in requests]
    events.sort(key=lambda e: e[0])
    state: dict = {}
    out = {}
    for _, side, row in events:
        if side == "u":
            state[row[3]] = row[4]
        else:
            _, did, n1, n2, cid = row
            hit = n1 in state
            guid = state[n1] if hit else ""
            out[did] = (hit, guid, enriched_reply(wrap(n1 + n2, 64), n1, cid, guid))
    return out
