"""Plain-Python version of dump parsing and digest recovery, used as a test oracle."""

from __future__ import annotations

import hashlib
import itertools
import math
import re

from csv_reference import parse_line


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def to_int(text):
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        return None


def parse(lines):
    """``(records, quarantine)`` from rows ``(dump, line_no, line)``."""
    headers = {d: len(parse_line(l, True)) for d, no, l in lines if no == 1}
    records, quarantine = [], []
    for dump, no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        if no == 1 or re.fullmatch(r"\s*", line) or dump not in headers:
            continue
        fields = parse_line(line, True)
        value = [t if (q or t != "") else None for t, q in fields]
        get = lambda i: value[i] if i < len(value) else None
        if len(fields) != headers[dump]:
            quarantine.append((dump, no, "ragged", line))
            continue
        rid = to_int(get(0))
        if rid is None:
            quarantine.append((dump, no, "bad_id", line))
        hints = [t for t, _ in fields[5:] if t != ""]
        records.append((dump, no, rid, get(1), get(2), to_int(get(3)), get(4), hints))
    return records, quarantine


def dedupe_letters(s: str) -> str:
    return "".join(dict.fromkeys(s))


def lookup(alpha: str) -> dict:
    out = {}
    for c in alpha:
        rest = alpha.replace(c, "")
        for p in itertools.permutations(rest):
            out.setdefault(sha("".join(p)), c)
    return out


def strings(residual: str, length: int) -> dict:
    out = {}
    for p in itertools.product(residual, repeat=length):
        out.setdefault(sha("".join(p)), "".join(p))
    return out


def recover(records, budget):
    """One row per record: ``(dump, id, name, digest, plaintext, status)`` and the hint details."""
    groups: dict = {}
    for dump, no, rid, name, alphabet, length, digest, hints in records:
        if rid is None:
            continue
        groups.setdefault((dump, rid), []).append((no, (name, alphabet, length, digest, tuple(hints))))
    lookups, spaces, out, details = {}, {}, [], {}
    for (dump, rid), items in groups.items():
        variants = {body for _, body in items}
        name, alphabet, length, digest, hints = min(items)[1]
        status, plain = None, None
        if len(variants) > 1:
            status = "conflict"
        elif alphabet is None or digest is None or length is None or length < 1:
            status = "invalid"
        else:
            alpha = dedupe_letters(alphabet)
            if math.factorial(len(alpha)) > budget:
                status = "over_budget"
            else:
                if hints and alpha not in lookups:
                    lookups[alpha] = lookup(alpha)
                table = lookups.get(alpha, {})
                resolved = [table.get(h) for h in hints]
                excluded = {c for c in resolved if c is not None}
                residual = "".join(c for c in alpha if c not in excluded)
                n_resolved = sum(1 for c in resolved if c is not None)
                details[(dump, rid)] = ("".join(c for c in alpha if c in excluded), residual, len(hints), n_resolved)
                if len(residual) ** length > budget:
                    status = "over_budget"
                elif n_resolved < len(hints):
                    status = "hints_unresolved"
                else:
                    key = (residual, length)
                    if key not in spaces:
                        spaces[key] = strings(residual, length)
                    plain = spaces[key].get(digest)
                    status = "solved" if plain is not None else "no_match"
        out.append((dump, rid, name, digest, plain if status == "solved" else None, status))
    return out, details
