"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers in their usual form, over the whole text.
The text between those matches is segmented by the random field. It scores whole candidate spans, so it can
weigh the number of digits, a check sum or the form of a domain. Spans have a greatest length, and dynamic
programming chooses the boundaries and kinds of all spans of a stretch together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcohort.llm.batches import add_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Around each "@", as a search from every letter would take quadratic time in a long word."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """The usual forms, by kind and then start; ends are exclusive."""
    spans = list(_emails(text))
    if not DIGITS.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
            spans.append(("phone", *m.span()))
    return spans


TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Every span of the random field holds a digit, an "@" or a written-out dot.
HINT = re.compile(r"[0-9@]|\b(?:dot|DOT)\b")
#: Characters around a hint that are segmented with it.
REACH = 60
MOST_TOKENS = 13
DOT = r"\s?(?:\.|\bdot\b|[\[(]dot[\])])\s?"
WRITTEN = re.compile(rf"[\w.+-]+\s?(?:@|\bat\b|[\[(]at[\])])\s?[\w-]+(?:{DOT}[\w-]+)*{DOT}[a-z]{{2,}}", re.I)
OCTETS = re.compile(r"\d{1,3}(?:\D{1,5}\d{1,3}){3}")
CUES = tuple(
    re.compile(rf"\b(?:{words})\W*(?:\w+\W+)?$", re.I)
    for words in ("e-?mail|mail|write|contact", "ip|host|server|address", "card|visa|iban", "phone|call|tel|fax|mobile|cell")
)


def features(text: str, start: int, end: int, tokens: int) -> list[float]:
    """What a candidate span looks like as a whole, and what stands around it."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    groups = DIGITS.findall(span)
    digits, letters = "".join(groups), sum(map(str.isalpha, span))
    return [
        1.0,
        bool(WRITTEN.fullmatch(span)),
        "@" in span,
        not letters and bool(OCTETS.fullmatch(span)) and all(int(g) <= 255 for g in groups) and "." in span,
        not letters and 16 <= len(digits) <= 19 and luhn(digits),
        not letters and 16 <= len(digits) <= 19,
        not letters and 9 <= len(digits) <= 13 and 3 <= len(groups) <= 5 and span[0] in "+(0123456789",
        not letters and len(digits) == 10 and len(groups) >= 3 and len(groups[-1]) == 4,
        span[0] in "+(",
        letters > 0 and bool(digits),
        len(groups) == 1,
        len(digits) < 7,
        (start > 0 and (text[start - 1].isalnum() or text[start - 1] in "+@(/=.-_")) + 0.0,
        (end < len(text) and (text[end].isalnum() or text[end] in "@/_-" or text[end : end + 2].strip(".,").isdigit())) + 0.0,
        tokens / MOST_TOKENS,
        *(bool(cue.search(before)) for cue in CUES),
    ]


def candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of tokens of a stretch, and its candidates: first token, token after the last, start and end."""
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
    hints = np.cumsum([0, *(bool(HINT.search(text[a:b])) for a, b in tokens)])
    found = []
    for i, (a, _) in enumerate(tokens):
        if text[a].isalnum() or text[a] in "+(":
            for j in range(i + 1, min(len(tokens), i + MOST_TOKENS) + 1):
                b = tokens[j - 1][1]
                if hints[j] > hints[i] and text[b - 1].isalnum():
                    found.append((i, j, a, b))
    return len(tokens), found


@dataclass(frozen=True)
class SpanField:
    """Weights by feature and kind. A token outside all spans scores 0."""

    weights: np.ndarray

    def decode(self, text: str, start: int, end: int) -> list[Span]:
        """The best-scoring set of spans in a stretch that do not overlap."""
        n, found = candidates(text, start, end)
        if not found:
            return []
        scores = np.array([features(text, a, b, j - i) for i, j, a, b in found], float) @ self.weights
        kind, score = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        ending: dict[int, list[int]] = {}
        for k, (_, j, _, _) in enumerate(found):
            ending.setdefault(j, []).append(k)
        best, chosen = [0.0] * (n + 1), [-1] * (n + 1)
        for j in range(1, n + 1):
            best[j] = best[j - 1]
            for k in ending.get(j, ()):
                if best[found[k][0]] + score[k] > best[j]:
                    best[j], chosen[j] = best[found[k][0]] + score[k], k
        spans, j = [], n
        while j > 0:
            k = chosen[j]
            if k >= 0:
                spans.append((KINDS[kind[k]], found[k][2], found[k][3]))
            j = found[k][0] if k >= 0 else j - 1
        return spans[::-1]

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """The patterns' spans, and those that the random field adds between them."""
        text = text or ""
        usual = pattern_spans(text)
        added = [s for a, b in _stretches(text, usual) for s in self.decode(text, a, b)]
        return usual, added


def _stretches(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Where hints stand outside ``taken``: stretches within a line that do not touch a taken span."""
    bounds = sorted((a, b) for _, a, b in taken)
    found: list[tuple[int, int]] = []
    k, line = 0, (-1, -1)
    for hint in HINT.finditer(text):
        at = hint.start()
        if found and at < found[-1][1] - REACH // 2:
            continue
        while k < len(bounds) and bounds[k][1] <= at:
            k += 1
        if k < len(bounds) and bounds[k][0] <= at:
            continue
        if not line[0] <= at <= line[1]:
            line = (text.rfind("\n", 0, at) + 1, end if (end := text.find("\n", at)) >= 0 else len(text))
        start = max(line[0], at - REACH, max((b for _, b in bounds[max(0, k - 4) : k]), default=0))
        end = min(line[1], at + REACH, bounds[k][0] if k < len(bounds) else len(text))
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


#: Made-up lines to learn from: forms that the patterns miss, and numbers that are no personal data.
EXAMPLES = """
please write to <email>jane.roe at example dot org</email> by friday
contact: <email>sales [at] example [dot] com</email>, thanks
my mail is <email>m_mustermann(at)example(dot)de</email> now
mail <email>info at shop dot example dot net</email> or visit us
call <phone>(555) 010-4477</phone> after nine
phone: <phone>555-010-2233</phone> or come by
tel. <phone>030 5550 1234</phone> in the morning
her mobile <phone>0171 555 0199</phone> is off
fax <phone>555.010.9876</phone> for orders
you can reach me on <phone>(030) 555-0142</phone> today
server at <ip>192 . 0 . 2 . 17</ip> is down
host <ip>198.51.100[.]23</ip> was blocked
card <card>4111.1111.1111.1111</card> was charged
visa <card>4012 / 8888 / 8888 / 1881</card> expires soon
version 2.10.3 came out on 2024-05-17 at 10:45
the price rose from 1,200.50 to 1,310.75 in 2019
order 48213377 of 12 items, page 14 of 220
token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
password=5f4dcc3b5aa765d61d 8327 deb882cf99
at 12:30 the score was 3 - 2, then 4 - 2
see chapters 1.2.3 and 4.5 and figure 10-12
we met at the dot on the map in 1998 and 2003
between 100 200 300 and 400 people came
isbn 978 3 16 148410 0 and issn 2049-3630
the dot at the end is missing, see line 20
from 1914-1918 and 1939-1945, pp. 101-110
""".strip().split("\n")
MARK = re.compile(r"<(\w+)>(.*?)</\1>")


def _example(line: str) -> tuple[str, list[Span]]:
    text, spans, at = "", [], 0
    for m in MARK.finditer(line):
        text += line[at : m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text, at = text + m[2], m.end()
    return text + line[at:], spans


def fit(texts: list[str], steps: int = 60, rate: float = 0.5, ridge: float = 0.02) -> SpanField:
    """Learn the weights from the made-up examples and from ``texts``, where the patterns' spans are the truth.

    ``texts`` must be a bounded sample. The likelihood of the true segmentation against all others is raised by its gradient.
    """
    cases = [(text, spans, 0, len(text)) for text, spans in map(_example, EXAMPLES)]
    for text in texts:
        spans = [s for s in pattern_spans(text) if s[2] - s[1] <= REACH]
        cases += [(text, spans, a, b) for a, b in _stretches(text, [])]
    known = []
    for text, spans, start, end in cases:
        n, found = candidates(text, start, end)
        if found:
            rows = np.array([features(text, a, b, j - i) for i, j, a, b in found], float)
            true = np.array([[(kind, a, b) in spans for kind in KINDS] for _, _, a, b in found], float)
            known.append((n, [(i, j) for i, j, _, _ in found], rows, true))
    weights = np.zeros((len(features(" 1 ", 1, 2, 1)), len(KINDS)))
    seen = np.full_like(weights, 1e-6)
    for _ in range(steps if known else 0):
        slope = -ridge * weights
        for n, found, rows, true in known:
            slope += rows.T @ (true - _marginals(n, found, rows @ weights)) / len(known) * 10
        seen += slope**2
        weights = weights + rate * slope / np.sqrt(seen)
    return SpanField(weights)


def _marginals(n: int, found: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of each candidate and kind over all segmentations of ``n`` tokens."""
    most = scores.max(axis=1, keepdims=True)
    total = (most[:, 0] + np.log(np.exp(scores - most).sum(axis=1))).tolist()
    ahead, behind = [0.0] + [-np.inf] * n, [-np.inf] * n + [0.0]
    by_end, by_start = sorted(range(len(found)), key=lambda k: found[k][1]), sorted(range(len(found)), key=lambda k: -found[k][0])
    k = 0
    for j in range(1, n + 1):
        sums = [ahead[j - 1]]
        while k < len(found) and found[by_end[k]][1] == j:
            sums.append(ahead[found[by_end[k]][0]] + total[by_end[k]])
            k += 1
        ahead[j] = _log_sum(sums)
    k = 0
    for i in range(n - 1, -1, -1):
        sums = [behind[i + 1]]
        while k < len(found) and found[by_start[k]][0] == i:
            sums.append(behind[found[by_start[k]][1]] + total[by_start[k]])
            k += 1
        behind[i] = _log_sum(sums)
    around = np.array([ahead[i] + behind[j] for i, j in found]) - ahead[n]
    return np.exp(scores + around[:, None])


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    most = max(values)
    return most + float(np.log(np.exp(np.array(values) - most).sum()))


def sample_texts(docs: DataFrame, rows: int = 100, id_col: str = "doc_id", text_col: str = "text", longest: int = 20_000) -> list[str]:
    """Up to ``rows`` texts with a digit, of ``longest`` characters at most, drawn by hash of their ids."""
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    ids = texts.where(F.col("text").rlike("[0-9]") & (F.length("text") <= longest)).select("id")
    ids = ids.orderBy(F.xxhash64("id"), "id").limit(rows)
    return [r.text for r in texts.join(F.broadcast(ids), "id").orderBy("id").collect()]


def find_personal_data(docs: DataFrame, model: SpanField, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``added_spans`` of each whole text; null counts as empty.

    Spans are (kind, start, end) in code points, end exclusive, by kind in the order of ``KINDS`` and then start.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = [model.find(t) for t in texts.to_pylist()]
            return [
                pa.array([
                    [dict(zip(("kind", "start", "end"), s)) for s in sorted(r[k], key=lambda s: (KINDS.index(s[0]), s[1]))]
                    for r in rows
                ], pa.list_(kind)) for k in (0, 1)
            ]

        return compute

    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    return add_columns(docs, text_col, f"pattern_spans {span}, added_spans {span}", make, keep)
