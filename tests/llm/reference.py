"""Plain Python versions of the corpus operators, for small tables: slow, direct and without Spark."""

from __future__ import annotations

import re
from collections import Counter

import regex
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(rows: list[tuple], window: int = 20) -> dict:
    """doc_id to (words, words removed, kept text), by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                gone.update(range(start, start + window))
            seen.add(passage)
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[doc_id] = (len(words), len(gone), " ".join(kept))
    return out


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict, bits: int = 4) -> dict:
    """doc_id to the smallest id reachable over fingerprints that differ in few bits."""
    ids = sorted(prints)
    label = {i: i for i in ids}
    for i in ids:
        open_ = [i] if label[i] == i else []
        while open_:
            a = open_.pop()
            for b in ids:
                if label[b] > i and b != i and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[b] = i
                    open_.append(b)
    return label


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def dropped_lines(rows: list[tuple], least_chars: int = 32) -> dict:
    """doc_id to the numbers of lines that repeat an earlier line, exactly or within one edit."""
    earlier: list[str] = []
    out = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        out[doc_id] = []
        for number, line in enumerate((text or "").split("\n")):
            if not WORD.search(line):
                continue
            close = lambda other: min(len(line), len(other)) >= least_chars and abs(len(line) - len(other)) <= 1
            near = lambda other: close(other) and edit_distance(line, other) <= 1
            if any(line == other or near(other) for other in earlier):
                out[doc_id].append(number)
            earlier.append(line)
    return out


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """The strict kinds of personal data, by the plain patterns."""
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        odd, even = digits[-1::-2], digits[-2::-2]
        if 14 <= len(digits) <= 19 and (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def licenses(text: str | None, templates: list[tuple[str, str]]) -> list[tuple[int, str]]:
    """(start, licence) by comparing every template with the whole text."""
    split = lambda t: [w for w in regex.split(r"[^\p{L}\p{N}]+", (t or "").lower()) if w]
    words, spans = split(text), set()
    for name, notice in templates:
        own = split(notice)
        width = 2 if len(own) < 80 else 5
        shingles = lambda ws: [tuple(ws[i : i + width]) for i in range(len(ws) - width + 1)]
        times = Counter(shingles(own))
        once = {s: n for n, s in enumerate(shingles(own)) if times[s] == 1}
        runs: list[list] = []
        for hit in sorted((place - once[s], place, once[s]) for place, s in enumerate(shingles(words)) if s in once):
            if not runs or hit[0] - runs[-1][-1][0] > max(1, len(once) // 4):
                runs.append([])
            runs[-1].append(hit)
        for run in runs:
            matched, places = len({n for _, _, n in run}), [place for _, place, _ in run]
            if matched / len(once) >= 0.8:
                start, end = min(places), max(places) + width
                spans.add((matched + width, matched / len(once), -start, name, start, end))
    kept: list[tuple] = []
    for span in sorted(spans, reverse=True):
        shared = lambda k: min(span[5], k[5]) - max(span[4], k[4])
        if all(2 * shared(k) <= min(span[5] - span[4], k[5] - k[4]) for k in kept):
            kept.append(span)
    return sorted((span[4], span[3]) for span in kept)


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """(host, path, rule, verdict) by trying every rule."""
    host, path = "", ""
    if url and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def leaks(text: str | None, items: dict[int, str], rate: float = 0.05) -> dict[int, int]:
    """Item to its least edit distance from any part of the text, where that is within the budget."""
    plain, found = " ".join((text or "").lower().split()), {}
    for item_id, item in items.items():
        row = [0] * (len(plain) + 1)
        for n, sign in enumerate(item.lower(), 1):
            above, row = row, [n]
            for i, other in enumerate(plain, 1):
                row.append(min(above[i] + 1, row[-1] + 1, above[i - 1] + (sign != other)))
        if min(row) <= int(rate * len(item)):
            found[item_id] = min(row)
    return found


def shards(sizes: dict[str, int], limit: int, prefix: str = "") -> dict[str, str]:
    """Bits of each document's hash to its shard, by splitting whatever is too large."""
    if sum(sizes.values()) <= limit or len(sizes) == 1:
        return dict.fromkeys(sizes, f"h{prefix}")
    halves = [{bits: size for bits, size in sizes.items() if bits.startswith(prefix + bit)} for bit in "01"]
    return {bits: shard for half, bit in zip(halves, "01") if half for bits, shard in shards(half, limit, prefix + bit).items()}
