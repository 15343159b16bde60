"""Plain-Python statements of what the registry jobs compute, for comparison."""

import ipaddress
import json
import re

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
METADATA = ["display_name", "display_description", "display_location", "notes"]


def canonical(text):
    """(canonical, family, sort key) of an address text, or None when invalid."""
    if text is None:
        return None
    s = text.strip().lower()
    if not s or "%" in s or "/" in s:
        return None
    try:
        a = ipaddress.ip_address(s)
    except ValueError:
        return None
    if a.version == 4:
        return str(a), 4, (4, int(a))
    groups = [format(int(a) >> (16 * (7 - i)) & 0xFFFF, "x") for i in range(8)]
    best_start, best_len, i = -1, 0, 0
    while i < 8:
        if groups[i] == "0":
            j = i
            while j < 8 and groups[j] == "0":
                j += 1
            if j - i > best_len:
                best_start, best_len = i, j - i
            i = j
        else:
            i += 1
    if best_len >= 2:
        left = ":".join(groups[:best_start])
        right = ":".join(groups[best_start + best_len:])
        text = f"{left}::{right}"
    else:
        text = ":".join(groups)
    return text, 6, (6, int(a))


class _Obj(list):
    pass


def parse_body(body):
    """(dns_name, metadata dict) of a request body, or None when rejected."""
    try:
        value = json.loads(body, object_pairs_hook=_Obj)
    except (ValueError, TypeError):
        return None
    if not isinstance(value, _Obj) or not value:
        return None
    name = value[0][0]
    chosen = [v for k, v in value if k == name][-1]
    if not isinstance(chosen, _Obj):
        return None
    fields = {}
    for k, v in chosen:
        fields[k] = v
    return name, {c: fields.get(c) for c in METADATA}


def owner_of(text):
    if text is None or not UUID.match(text.lower()):
        return None
    return text.lower()


def resolved(records):
    """name -> (ipv4 list, ipv6 list) in address order, from (name, text) rows."""
    by_name = {}
    for name, text in records:
        c = canonical(text)
        if c is not None:
            by_name.setdefault(name, {})[c[2]] = c
    out = {}
    for name, entries in by_name.items():
        ordered = [entries[k] for k in sorted(entries)]
        out[name] = ([c[0] for c in ordered if c[1] == 4], [c[0] for c in ordered if c[1] == 6])
    return out


def register_sequentially(requests, records, stored_names, stored_addresses):
    """request_seq -> (status, dns_name, ipv4, ipv6), one request at a time."""
    resolution = resolved(records)
    names = set(stored_names)
    taken = {canonical(a)[2] for a in stored_addresses}
    out = {}
    for seq, owner, body in sorted(requests, key=lambda r: r[0]):
        parsed = parse_body(body)
        if parsed is None or owner_of(owner) is None:
            out[seq] = ("rejected", parsed[0] if parsed else None, None, None)
            continue
        name = parsed[0]
        v4, v6 = resolution.get(name, ([], []))
        keys = {canonical(a)[2] for a in v4 + v6}
        if name in names or keys & taken:
            out[seq] = ("rejected", name, v4, v6)
            continue
        names.add(name)
        taken |= keys
        out[seq] = ("accepted", name, v4, v6)
    return out
