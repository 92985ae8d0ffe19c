"""A plain-Python model of the call-record rules, used as a brute-force check.

It reads the message and layout tables with pyarrow and applies the rules
one message at a time, the slow and obvious way.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

CONTROL = "".join(chr(c) for c in range(0x21))


def load(folder: str):
    msgs = pq.read_table(os.path.join(folder, "cdr_messages.parquet")).to_pylist()
    layout = sorted(pq.read_table(os.path.join(folder, "cdr_layout.parquet")).to_pylist(), key=lambda r: r["position"])
    return msgs, layout


def distinct(msgs):
    seen = {}
    for m in msgs:
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return seen


def fields_of(value: bytes | None):
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    parts = text.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def key_of(fields, key_positions):
    if fields is None:
        return None, "null_payload"
    if len(fields) < max(key_positions) + 1:
        return None, "missing_key_field"
    return "-".join(fields[p] for p in key_positions), None


def cells_of(fields, n):
    return [(fields[i] if i < len(fields) else "").strip(CONTROL) for i in range(n)]


class Model:
    def __init__(self, folder: str):
        msgs, layout = load(folder)
        self.raw = msgs
        self.columns = [r["column_name"] for r in layout]
        self.keys = [r["position"] for r in sorted((r for r in layout if r["key_rank"]), key=lambda r: r["key_rank"])]
        self.messages = distinct(msgs)
        self.parsed = {}
        for mid, m in self.messages.items():
            f = fields_of(m["value"])
            key, reason = key_of(f, self.keys)
            self.parsed[mid] = (key, reason, None if f is None else cells_of(f, len(self.columns)))

    def accepted(self):
        return {mid: p for mid, p in self.parsed.items() if p[0] is not None}

    def table(self):
        best = {}
        for mid, (key, _, cells) in self.accepted().items():
            if key not in best or mid > best[key][0]:
                best[key] = (mid, cells)
        return {k: v[1] for k, v in best.items()}

    def partitions(self):
        out = defaultdict(list)
        for (t, p, o), (key, _, _) in self.parsed.items():
            out[(t, p)].append((o, key is not None))
        return out
