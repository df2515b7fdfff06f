"""Plain restatements of what the operators compute, for small inputs on one machine."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def windows(items: list[str], k: int) -> list[tuple[str, ...]]:
    return [tuple(items[i:i + k]) for i in range(len(items) - k + 1)]


def near_duplicates(texts: dict[int, str | None], percent: int = 80, k: int = 5) -> dict[int, tuple[int, int]]:
    """Per document the size of its shingle set and the smallest document that links reach."""
    sets = {i: set(windows(w, k) if len(w := words(lower(t or ""))) >= k else [tuple(w)] if w else []) for i, t in texts.items()}
    holders, parent = defaultdict(list), {i: i for i in texts}
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    both = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, b), n in both.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def surface_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated five-word windows."""
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    seen = Counter(windows(w, 5))
    covered = {j for i, x in enumerate(windows(w, 5)) if seen[x] > 1 for j in range(i, i + 5)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def without_shared_lines(texts: dict[int, str | None], min_docs: int) -> dict[int, tuple[str, int, int]]:
    key = lambda line: lower(line.strip(BLANKS))
    found = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")})
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < min_docs]
        out[i] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


def without_repeated_spans(texts: dict[int, str | None], k: int) -> dict[int, tuple[str, int, int]]:
    first = {}
    for i in sorted(texts):
        for x in windows(words(texts[i]), k):
            first.setdefault(x, i)
    out = {}
    for i, t in texts.items():
        w = words(t)
        gone = {j for p, x in enumerate(windows(w, k)) if first[x] < i for j in range(p, p + k)}
        out[i] = " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)
    return out
