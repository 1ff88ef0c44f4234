"""Find personal data in text: by pattern, and by a skip-chain conditional random field.

Patterns find well-formed emails, IP addresses, card numbers and phone numbers. People also
write them without the plus sign, with a mistyped digit or in pieces, and then often repeat what
stands elsewhere in the document in full. The random field finds these:

* Its variables are the tokens that could be personal data: number-like runs and tokens around
  an '@'. All other words are fixed as no entity, so most documents need no inference.
* Each token has a potential for its shape, and neighbouring tokens have one for their labels.
* Distant tokens with the same digits, or the same letters and digits, are joined by a skip
  edge, whose potential favours equal labels.
* What a pattern has found is observed. Loopy message passing carries it along the edges until
  the marginals settle; a token whose most likely label is an entity becomes a span.

The potentials are trained piecewise from counts over the whole corpus, where the patterns'
finds serve as labels.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import map_batches, stored, texts
from lethe.llm.spans import Span, digest, listed

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"  # what may stand before an email's '@'
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# A name with a number, or a run of digits, marks and single spaces. Neither gives back what it took.
NUMBER = re.compile(r"(?<![A-Za-z.])[A-Za-z][A-Za-z.]*+[0-9]++|(?P<run>[0-9][0-9().-]*+(?:\x20[0-9().-]++)*+)")
WORD = re.compile(r"\S+")
LABELS = 1 + len(KINDS)  # 0 is no entity
DAMPING = 0.3  # of each new message, the share of the old one
PATIENCE = 100  # rounds after which the damping grows, so that messages that swing settle too
SETTLED = 1e-4
NEAR = 40  # characters between neighbours that are joined by a chain edge
FEATURES = 24


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Names with a number, and runs of digits up to the last digit that follows a digit or a mark."""
    for m in NUMBER.finditer(text):
        start, end = m.span()
        if m["run"]:
            while end > start + 1 and not (text[end - 1].isdigit() and text[end - 2] != " "):
                end -= 1
            if end == start + 1:
                continue
            start -= text[start - 1 : start] == "("
            start -= text[start - 1 : start] == "+"
        yield start, end


def _emails(text: str) -> list[Span]:
    """Emails from left to right. Each '@' is looked at once, so long runs cost no more."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(LOCAL))
        done = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            spans.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", done)
    return spans


def pattern_entities(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost first and without overlap within a kind."""
    spans: list[Span] = []
    if "@" in text:
        spans += _emails(text)
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text)
                  if len(m[0]) >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


@dataclass(frozen=True)
class Token:
    start: int
    end: int
    shape: int  # a bit for each feature that holds
    keys: tuple[str, ...]  # tokens that share one are similar
    label: int  # what the patterns found here, 0 for nothing


def _shape(text: str, digits: str) -> int:
    groups = len(re.findall("[0-9]+", text))
    holds = [
        True, "@" in text, text.startswith("+"), "(" in text, "." in text, "-" in text, " " in text,
        any(c.isalpha() for c in text), text.count(".") == 3, groups == 1, groups == 4, groups > 5,
        *(low <= len(digits) <= high for low, high in (
            (0, 0), (1, 3), (4, 6), (7, 8), (9, 9), (10, 10), (11, 11), (12, 15), (16, 16), (17, 19), (20, 10**9))),
        "@" in text and "." in text.rpartition("@")[2],
    ]
    return sum(1 << i for i, x in enumerate(holds) if x)


def tokens(text: str, base: list[Span]) -> list[Token]:
    """The pattern finds and the other tokens that could be personal data, in order."""
    if not base and not DIGIT.search(text) and "@" not in text:
        return []
    found = [(a, b, 1 + KINDS.index(kind)) for kind, a, b in base]
    taken = sorted((a, b) for a, b, _ in found)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else np.empty(0)
    others = [m.span() for m in WORD.finditer(text) if "@" in m[0]] if "@" in text else []
    for start, end in [*others, *_numbers(text)]:
        before = int(np.searchsorted(starts, end))
        if not before or reach[before - 1] <= start:
            found.append((start, end, 0))
    out = []
    for start, end, label in sorted(found):
        own = text[start:end]
        digits = _digits(own)
        keys = [f"d{digits}", f"d{digits[-10:]}"] if len(digits) >= 7 else []
        if any(c.isalpha() for c in own):
            name = own.partition("@")[0].strip(".,;:!?").lower()
            keys += [f"n{name}"] if len(name) >= 4 else []
        out.append(Token(start, end, _shape(own, digits), tuple(dict.fromkeys(keys)), label))
    return out


def edges(nodes: list[Token]) -> list[tuple[int, int, int]]:
    """(node, later node, 0 for a chain edge or 1 for a skip edge).

    A skip edge leads to the previous similar token. A token that no pattern found has another to
    the last similar find before it, or else to the first one after it, so that evidence reaches
    it directly and the number of edges stays in proportion to the tokens.
    """
    out = [(i, i + 1, 0) for i in range(len(nodes) - 1) if nodes[i + 1].start - nodes[i].end <= NEAR]
    last: dict[str, int] = {}
    found: dict[str, int] = {}
    for i in range(len(nodes) - 1, -1, -1):
        if nodes[i].label:
            found.update(dict.fromkeys(nodes[i].keys, i))
    skips = set()
    for i, node in enumerate(nodes):
        for known in (last,) if node.label else (last, found):
            skips |= {(min(i, known[k]), max(i, known[k]), 1) for k in node.keys if k in known}
        last.update(dict.fromkeys(node.keys, i))
        if node.label:
            found.update(dict.fromkeys(node.keys, i))
    return out + sorted(skips)


@dataclass(frozen=True)
class Field:
    """Potentials as logarithms."""

    shape: np.ndarray  # (features, labels)
    pairs: np.ndarray  # (chain or skip, labels, labels)

    def marginals(self, nodes: list[Token]) -> np.ndarray:
        """Each token's label probabilities, by loopy belief propagation."""
        bits = np.array([[n.shape >> i & 1 for i in range(FEATURES)] for n in nodes])
        own = bits @ self.shape
        for i, node in enumerate(nodes):
            if node.label:
                own[i] = np.where(np.arange(LABELS) == node.label, 0, -1e9)  # however many tokens disagree
        links = np.array(edges(nodes), np.int64).reshape(-1, 3)
        source, target = np.concatenate([links[:, :2], links[:, 1::-1]]).T
        potential = np.concatenate([self.pairs[links[:, 2]], self.pairs[links[:, 2]].transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(links)) + len(links), np.arange(len(links))])
        messages = np.zeros((len(source), LABELS))
        moved, step, rounds = np.inf if len(links) else 0, 1 - DAMPING, 0
        while moved >= SETTLED:
            belief = own.copy()
            np.add.at(belief, target, messages)
            new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potential, axis=1)
            new = (1 - step) * messages + step * (new - new.max(axis=1, keepdims=True))
            moved, messages, rounds = np.abs(new - messages).max(), new, rounds + 1
            if rounds > PATIENCE:
                step *= 0.95
        np.add.at(own, target, messages)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)


def fit(counts: list[tuple[int, int, int, float]]) -> Field:
    """A field from (kind, a, b, count): kind 2 has a shape and a label, 0 and 1 the labels at
    the ends of chain and skip edges."""
    shapes = [(a, b, n) for kind, a, b, n in counts if kind == 2]
    weights = np.zeros((FEATURES, LABELS))
    if shapes:
        bits = np.array([[a >> i & 1 for i in range(FEATURES)] for a, _, _ in shapes], float)
        label = np.eye(LABELS)[[b for _, b, _ in shapes]]
        share = np.array([n for _, _, n in shapes], float)[:, None]
        share /= share.sum()
        for _ in range(2000):
            p = np.exp(bits @ weights - (bits @ weights).max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            weights += 0.5 * (bits.T @ (share * (label - p)) - 1e-4 * weights)
    pairs = np.zeros((2, LABELS, LABELS))
    for kind in (0, 1):
        # Start from one sighting of each pair and, on skip edges, from ten of each equal pair.
        seen = np.ones((LABELS, LABELS)) + 10 * kind * np.eye(LABELS)
        for k, a, b, n in counts:
            if k == kind and (a and b or not kind):
                seen[a, b] += n
        seen += seen.T.copy()
        if kind:
            # What a pattern misses is no evidence that a likeness is something else, so being no
            # entity beside an entity counts as two different entities do.
            same = np.eye(LABELS, dtype=bool)
            inner = seen[1:, 1:]
            seen[0, 0] = inner[same[1:, 1:]].mean()
            seen[0, 1:] = seen[1:, 0] = inner[~same[1:, 1:]].mean()
            pairs[kind] = np.log(seen / np.sqrt(np.outer(seen[same], seen[same])))
        else:
            joint = seen / seen.sum()
            pairs[kind] = np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))
    return Field(weights, pairs)


def train(documents: DataFrame) -> Field:
    """Potentials from all ``documents``. Only counts by shape and label reach the driver; there
    are a few hundred of them for a corpus of any size."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            nodes = tokens(text, pattern_entities(text))
            counts.update((2, n.shape, n.label) for n in nodes)
            counts.update((kind, nodes[i].label, nodes[j].label) for i, j, kind in edges(nodes))
        columns = list(zip(*((*key, n) for key, n in counts.items()), strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kind", "a", "b", "n"])

    counted = map_batches(texts(documents).select("text"), make, "kind bigint, a bigint, b bigint, n bigint")
    return fit([tuple(r) for r in counted.groupBy("kind", "a", "b").agg(F.sum("n")).collect()])


def entities(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """(pattern spans, spans the field adds)."""
    base = pattern_entities(text)
    nodes = tokens(text, base)
    if all(n.label for n in nodes):
        return base, []
    best = field.marginals(nodes).argmax(axis=1)
    return base, [(KINDS[b - 1], n.start, n.end) for n, b in zip(nodes, best, strict=True) if b and not n.label]


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row of ``documents``.

    The counts and the digest are of the spans found by pattern; ``spans`` lists all. A null text
    is empty.
    """
    field = train(documents)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column(1).to_pylist():
            base, more = entities(text, field)
            counts = [sum(k == kind for k, _, _ in base) for kind in KINDS]
            rows.append((*counts, digest(listed(base, KINDS)), listed(base + more, KINDS)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
            ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return map_batches(
        texts(documents), make, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string")
