"""Plain Python versions of the operators, slow and direct, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def quality_counts(text: str | None) -> tuple:
    w, text = words(text), text or ""
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if words(x)]
    failed = len(w) < 20 or 100 * len(inside) > 30 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


def contamination(docs: list[tuple], items: list[tuple], window: int = 10) -> Counter:
    phrases = defaultdict(set)
    for item, text in items:
        w = TERMS.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrases[tuple(w[i : i + window])].add(str(item))
    out = Counter()
    for doc, text in docs:
        w, hit, found = TERMS.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if (p := tuple(w[i : i + size])) in phrases:
                    hit |= set(range(i, i + size))
                    found |= phrases[p]
        out[doc, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)] += 1
    return out


def line_key(line: str) -> str:
    return line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)


def repeated_lines(docs: list[tuple], documents: int = 5, characters: int = 40) -> Counter:
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(line_key(line)) >= characters:
                holders[line_key(line)].add(doc)
    out = Counter()
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(line_key(x), ())) < documents or doc == max(h)]
        out[doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    return out


def fingerprint(text: str | None) -> int:
    w = words((text or "").translate(LOWER))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: list[tuple]) -> Counter:
    prints = [(doc, fingerprint(text)) for doc, text in docs]
    parent = {p: p for _, p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    distinct = list(parent)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    first = {}
    for doc, p in prints:
        first[root(p)] = min(doc, first.get(root(p), doc))
    return Counter((doc, f"{p:016x}", first[root(p)]) for doc, p in prints)


def repeated_passages(docs: list[tuple], window: int = 35) -> Counter:
    texts = [words(text) for _, text in docs]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    out = Counter()
    for (doc, _), w in zip(docs, texts, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        out[doc, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    return out


ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _listed(spans: list[tuple], kinds: tuple) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]))))


def secrets(text: str | None) -> tuple:
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ("assign", "access", "hex")
    return (*(sum(s[0] == k for s in spans) for k in kinds), sha(_listed(spans, kinds)))


def _luhn(digits: str) -> bool:
    twice = "0246813579"
    return sum(int(twice[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str | None) -> tuple:
    text = text or ""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(number(m)) <= 19 and _luhn(number(m))]
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(number(m)) <= 15]
    kinds = ("email", "ip", "card", "phone")
    return (*(sum(s[0] == k for s in spans) for k in kinds), sha(_listed(spans, kinds)))


def named_licenses(text: str | None) -> tuple:
    w = TERMS.findall((text or "").translate(LOWER))
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    places = [(i, label) for i in range(len(w)) for words, label in names.items() if tuple(w[i : i + len(words)]) == words]
    at = [i for i, _ in places]
    return len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def collocations(docs: list[tuple], at_least: int = 100, top: int = 2000) -> Counter:
    """``docs`` as (language, text)."""
    found, out = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in often.items():
            if (p, a) not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out[lang, rank, p.decode(), -a, left, right, n, -score] += 1
    return out


def hard_negatives(rows: list[tuple], every: int, scale: int = 256) -> Counter:
    """``rows`` as (id, label, vector) with usable values; anchors are ids divisible by ``every``."""
    rows, out = {(i, label, tuple(math.floor(scale * x) for x in v)) for i, label, v in rows}, Counter()
    for anchor, label, v in rows:
        if anchor % every == 0:
            scored = sorted({(-sum(map(int.__mul__, v, w)), i, x == label) for i, x, w in rows if i != anchor})
            for positive, p, _ in [r for r in scored if r[2]][:5]:
                fits = [r for r in scored if not r[2] and 50 * -positive <= 100 * -r[0] <= 95 * -positive][:3]
                for rank, (score, n, _) in enumerate(fits, 1):
                    out[anchor, p, rank, n, -positive, -score] += 1
    return out
