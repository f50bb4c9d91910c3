"""Plain-Python versions of the delimited-file jobs, used as test oracles."""

from __future__ import annotations

import itertools
import re


def parse_line(line: str, trim_leading: bool = False) -> list[tuple[str, bool]]:
    """Fields of one line as ``(text, quoted)``, by a character loop."""
    fields = []
    i, n = 0, len(line)
    while True:
        j = i
        if trim_leading:
            while j < n and line[j] in " \t":
                j += 1
        if j < n and line[j] == '"':
            k, buf = j + 1, []
            while k < n:
                c = line[k]
                if c == "\\" and k + 1 < n:
                    buf.append(line[k:k + 2])
                    k += 2
                    continue
                if c == '"':
                    k += 1
                    break
                buf.append(c)
                k += 1
            text, quoted = "".join(buf).replace('\\"', '"'), True
            while k < n and line[k] != ";":
                k += 1
        else:
            k = j
            while k < n and line[k] != ";":
                k += 1
            text, quoted = line[j:k], False
        fields.append((text, quoted))
        if k >= n:
            return fields
        i = k + 1


def numbered_lines(content: str) -> list[tuple[int, str]]:
    out = []
    for no, raw in enumerate(content.split("\n"), start=1):
        text = re.sub("\r$", "", raw)
        if text != "":
            out.append((no, text))
    return out


def is_table(name: str, content) -> bool:
    return name.endswith(".csv") and content is not None and content != ""


def tables(sources):
    """Yield ``(file_id, folder, file_name, header, data_lines)`` for table files."""
    for fid, folder, name, content in sources:
        if not is_table(name, content):
            continue
        lines = numbered_lines(content)
        header = [t for t, _ in parse_line(lines[0][1])] if lines else []
        yield fid, folder, name, header, lines[1:]


def inventory(sources):
    out = []
    for fid, folder, name, content in sources:
        if is_table(name, content):
            lines = numbered_lines(content)
            ncol = len(parse_line(lines[0][1])) if lines else 0
            out.append((fid, folder, name, True, ncol, max(len(lines) - 1, 0)))
        else:
            out.append((fid, folder, name, False, None, None))
    return out


def cells(sources):
    out = []
    for fid, folder, name, header, data in tables(sources):
        for row_no, (_, text) in enumerate(data, start=1):
            fields = parse_line(text)
            for ci, hname in enumerate(header):
                value = fields[ci][0] if ci < len(fields) else None
                out.append((fid, row_no, ci + 1, hname, value if value else None))
    return out


def ragged(sources):
    out = []
    for fid, folder, name, header, data in tables(sources):
        for line_no, text in data:
            nf = len(parse_line(text))
            if nf != len(header):
                out.append((fid, line_no, nf, len(header)))
    return out


def column_values(sources, nulls="literal", qualify=False):
    """``{folder: {column: set(values)}}`` and ``{folder: {column: [values...]}}``."""
    sets, lists, owner = {}, {}, {}
    for fid, folder, name, header, data in tables(sources):
        table = name[: -len(".csv")]
        for _, text in data:
            fields = parse_line(text)
            for ci, hname in enumerate(header):
                col = f"{table}.{hname}" if qualify else hname
                owner.setdefault(folder, {})[col] = table
                value = fields[ci][0] if ci < len(fields) else ""
                if value == "":
                    if nulls == "ignore":
                        sets.setdefault(folder, {}).setdefault(col, set())
                        continue
                    value = "null"
                sets.setdefault(folder, {}).setdefault(col, set()).add(value)
                lists.setdefault(folder, {}).setdefault(col, []).append(value)
    return sets, lists, owner


def inds(sources, nulls="literal", qualify=False):
    sets, _, _ = column_values(sources, nulls, qualify)
    out = []
    for folder, cols in sets.items():
        cols = {c: v for c, v in cols.items() if v}
        for a, b in itertools.permutations(cols, 2):
            if cols[a] <= cols[b]:
                out.append((folder, a, b))
    return out


def value_sets(sources):
    sets, _, _ = column_values(sources)
    out = []
    for folder, cols in sets.items():
        holders: dict[str, set] = {}
        for col, values in cols.items():
            for v in values:
                holders.setdefault(v, set()).add(col)
        counts: dict[tuple, int] = {}
        for attrs in holders.values():
            key = tuple(sorted(attrs, key=lambda s: s.encode()))
            counts[key] = counts.get(key, 0) + 1
        out.extend((folder, list(k), n) for k, n in counts.items())
    return out


def fk_candidates(sources):
    sets, lists, owner = column_values(sources, nulls="ignore", qualify=True)
    out = []
    for folder, cols in sets.items():
        for a, b in itertools.permutations(cols, 2):
            if owner[folder][a] == owner[folder][b] or not cols[a]:
                continue
            values_b = lists.get(folder, {}).get(b, [])
            if cols[a] <= cols[b] and len(values_b) == len(set(values_b)):
                out.append((folder, a, b, len(cols[a])))
    return out


def column_profile(sources):
    sets, lists, owner = column_values(sources, nulls="ignore", qualify=True)
    for fid, folder, name, header, data in tables(sources):
        for hname in header:
            sets.setdefault(folder, {}).setdefault(f"{name[: -len('.csv')]}.{hname}", set())
    out = []
    for folder, cols in sets.items():
        for c, values in cols.items():
            filled = lists.get(folder, {}).get(c, [])
            inc_in = sum(1 for b in cols if b != c and values and values <= cols[b])
            incs = sum(1 for a in cols if a != c and cols[a] and cols[a] <= values)
            out.append((folder, c, len(filled), len(values), bool(filled) and len(filled) == len(values),
                        inc_in, incs))
    return out
