"""Plain-Python implementations the tests compare the Spark jobs with."""

from __future__ import annotations

import base64
import json
import re

KEYS = ("sender", "recipient", "id", "string", "file", "filename")


def parse_envelope(raw):
    """(error, fields) with the library's validity rules, using Python's json module."""
    if raw is None or re.fullmatch(r"\s*", raw):
        return "empty", {}

    def reject(x):
        raise ValueError(x)

    try:
        v = json.loads(raw, parse_constant=reject)
    except ValueError:
        return "not_json", {}
    if not isinstance(v, dict):
        return "not_object", {}
    if any(k in v and not isinstance(v[k], str) for k in KEYS):
        return "bad_type", {}
    return None, {k: v.get(k) for k in KEYS}


def safe_name(name: str) -> str:
    return name.strip("./").split("/")[-1].lstrip(".")


def strict_b64(text: str):
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", text)
    if len(cleaned) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", cleaned):
        return None
    return base64.b64decode(cleaned)


def receiver_inbox(rows):
    """rows: dicts of inbound (deduplicated or not). Returns {(recipient, id): kept row + fields}."""
    seen = {}
    for r in rows:
        seen[(r["recipient"], r["recv_seq"])] = r
    best = {}
    for r in seen.values():
        err, f = parse_envelope(r["raw"])
        if err is not None or f.get("id") is None:
            continue
        key = (r["recipient"], f["id"])
        if key not in best or r["recv_seq"] < best[key][0]["recv_seq"]:
            best[key] = (r, f)
    return best
