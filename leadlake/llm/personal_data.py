"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A linear-chain conditional random field over word shapes adds
other spellings, such as phone numbers without a country code. It is fitted on the small table of labelled lines below
and decodes the surroundings of every digit and at-sign by Viterbi, many windows at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Made-up lines; personal data stands in braces with its kind.
LABELLED_LINES = """
call {phone (212) 555-0182} before noon
phone: {phone 212-555-0143} or write
reach us at {phone 646.555.0117} today
my number is {phone (415) 555 0199} thanks
tel {phone 020 7946 0958} london office
fax {phone 0171-5550-1234} and mail
Ring {phone 555-0126} after six
mobile {phone 07700 900123} ask for details
contact {phone 312-555-0171} ext 4
write to {email jane.roe (at) mail.example.org} soon
mail {email info [at] shop.example.com} for prices
address {email sales (at) example.net} works too
ask {email tom.poe [at] example.org} about it
sent on 2024-03-18 at 10:45 by post
the years 1998-2004 were good
order 48213 costs 1,299.00 in total
version 3.14.2 of the tool
pages 120-148 of volume 12
id 4829104756382910 was stored
number 9807915762804490 and 7536784127813050 follow
isbn 978-3-16-148410-0 is printed inside
room 12 on floor 3 at noon
about 250 people and 40 cars
chapter 7 section 21 line 3
key a3f9c2e17b604d58 was rotated
user @handle wrote this at 9
from 1,200 to 3,400 units in 2019
ratio 0.75 and 12.5 percent
score 21-14 in the final
it was sold at 19.99 each
the 2nd of 14 parts
plain words without any data follow here
"""
_MARK = re.compile(r"\{(\w+) ([^}]*)\}")
_TOKEN = re.compile(r"\S+")
_EDGES = ".,;:!?*#$%&|\"' \t\r\n"
_SPACE = re.compile(r"\s")
_HIT = re.compile(r"[0-9@]+|[(\[]at[)\]]")
LEFT, RIGHT = 48, 64
WINDOW, OVERLAP = 256, 32  # tokens; a phone number has 15 digits at most, so fewer than 32 tokens even when all are apart
STATES = ("O", *(f"{b}-{k}" for k in ("email", "phone") for b in "BI"))


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, in the order of KINDS, then by start."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:  # the characters before an at-sign cannot hold another one, so each sign is tried once
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            found.append(("email", start, free))
        at = text.find("@", free)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if len(m[0]) >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@lru_cache(100_000)
def shape(token: str) -> tuple[str, ...]:
    """What the model sees of a token: its shape with digit runs counted, and a coarser form."""
    core = token.strip(".,;:!?*#$%&|\"'")
    exact = re.sub(r"[0-9]+", lambda m: str(min(9, len(m[0]))), re.sub(r"[^\W\d_]+", "a", core))
    digits = sum(c.isdigit() for c in core)
    kind = "word" if core.isalpha() else "digits" if core.isdigit() else "mixed"
    return f"s{exact[:24]}", f"c{kind}{min(digits, 12)}", f"w{core.lower()}" if core.isalpha() and len(core) < 8 or "at" in core[1:3] else "w"


class ShapeField:
    """Linear-chain conditional random field; its features are the shapes of a token and of its neighbours."""

    def __init__(self, lines: str = LABELLED_LINES, steps: int = 300, rate: float = 0.5, decay: float = 0.002):
        chains, tags = [], []
        for line in filter(None, lines.splitlines()):
            tokens, own = [], []
            for part in re.split(r"(\{[^}]*\})", line):
                mark = _MARK.fullmatch(part)
                words = (mark[2] if mark else part).split()
                tokens += words
                own += [STATES.index(f"{'I' if i else 'B'}-{mark[1]}") if mark else 0 for i in range(len(words))]
            chains.append(tokens)
            tags.append(own)
        self.features: dict[str, int] = {}
        for chain in chains:
            for names in self._names(chain):
                for n in names:
                    self.features.setdefault(n, len(self.features) + 1)
        n = len(STATES)
        self.emit, self.move = np.zeros((len(self.features) + 1, n)), np.zeros((n, n))
        self.begin = np.where([s.startswith("I") for s in STATES], -1e4, 0.0)
        self.barred = np.array([[b.startswith("I") and a[1:] != b[1:] for b in STATES] for a in STATES])
        x, mask = self.matrix(chains)
        y = np.zeros(mask.shape, int)
        for i, own in enumerate(tags):
            y[i, : len(own)] = own
        both = mask[:, 1:] & mask[:, :-1]
        for _ in range(steps):
            unary, pairs = self._marginals(x, mask)
            unary -= np.eye(n)[y]
            unary[~mask] = 0
            slope = np.zeros_like(self.emit)
            np.add.at(slope, x, np.broadcast_to(unary[:, :, None, :], (*x.shape, n)))
            moves = pairs[both].sum(0)
            np.add.at(moves, (y[:, :-1][both], y[:, 1:][both]), -1)
            self.emit -= rate * (slope / len(chains) + decay * self.emit)
            self.move -= rate * (moves / len(chains) + decay * self.move)
            self.emit[0] = 0

    @staticmethod
    def _names(chain: list[str]) -> list[list[str]]:
        shapes = [("<",), *(shape(t) if len(t) < 256 else shape.__wrapped__(t) for t in chain), (">",)]
        return [[*shapes[i], *(f"-{s}" for s in shapes[i - 1]), *(f"+{s}" for s in shapes[i + 1])] for i in range(1, len(shapes) - 1)]

    def matrix(self, chains: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """chain x token x feature numbers, 0 for unknown ones, and which tokens exist."""
        x = np.zeros((len(chains), max(map(len, chains), default=0), 9), np.int32)
        mask = np.zeros(x.shape[:2], bool)
        for i, chain in enumerate(chains):
            mask[i, : len(chain)] = True
            for j, names in enumerate(self._names(chain)):
                x[i, j, : len(names)] = [self.features.get(n, 0) for n in names]
        return x, mask

    def _marginals(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        emit, move = self.emit[x].sum(2), np.where(self.barred, -1e4, self.move)
        emit[:, 0] += self.begin
        emit[~mask] = 0
        forward, backward = emit.copy(), np.zeros_like(emit)
        for t in range(1, emit.shape[1]):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + move, axis=1) + emit[:, t]
            forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
        for t in range(emit.shape[1] - 2, -1, -1):
            step = np.logaddexp.reduce(move + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        unary = np.exp(forward + backward - total[:, :, None])
        pairs = np.exp(forward[:, :-1, :, None] + move + (emit + backward)[:, 1:, None, :] - total[:, :, None, None])
        return unary, pairs

    def decode(self, chains: list[list[str]]) -> np.ndarray:
        """The most likely states of all chains by Viterbi, 0 beyond their ends."""
        x, mask = self.matrix(chains)
        emit, move = self.emit[x].sum(2), np.where(self.barred, -1e4, self.move)
        best, back = emit[:, 0] + self.begin, []
        for t in range(1, emit.shape[1]):
            scores = best[:, :, None] + move
            back.append(np.where(mask[:, t, None], scores.argmax(1), np.arange(len(STATES))))
            best = np.where(mask[:, t, None], scores.max(1) + emit[:, t], best)
        state = best.argmax(1)
        states = [state]
        for step in reversed(back):
            state = step[np.arange(len(chains)), state]
            states.append(state)
        return np.where(mask, np.array(states[::-1]).T, 0)


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text around digits and at-signs; they begin and end at white space and do not touch."""
    low = high = -1
    for hit in _HIT.finditer(text):
        begin = max(0, hit.start() - LEFT)
        if 0 <= high < begin:
            space = _SPACE.search(text, high)
            high = space.start() if space else len(text)
            if high < begin:
                yield low, high
        if high < begin:
            low = begin
            while low and not text[low - 1].isspace():
                low -= 1
        high = max(high, hit.end() + RIGHT)
    if high >= 0:
        space = _SPACE.search(text, high)
        yield low, space.start() if space else len(text)


def windows(text: str) -> Iterator[tuple[list[tuple[str, int]], int, int]]:
    """The tokens around digits and at-signs with their places, and from where to where they are the window's own.

    Long parts are read in windows that overlap by more tokens than a span has, so each span is whole in the window
    that owns any of its tokens.
    """
    for low, high in surroundings(text):
        tokens, first = [], 0
        for m in _TOKEN.finditer(text, low, high):
            if len(tokens) == WINDOW:
                yield tokens, first, WINDOW - OVERLAP
                tokens, first = tokens[-2 * OVERLAP :], OVERLAP
            tokens.append((m[0], m.start()))
        if tokens:
            yield tokens, first, len(tokens)


def sound_parts(kind: str, body: str) -> Iterator[tuple[int, int]]:
    """Where in a found span its kind can stand: all of it, or what is left beside fixed patterns if it has too many digits for one number."""
    free, taken = 0, []
    if kind == "phone" and len(_NOT_DIGIT.sub("", body)) > 15:
        taken = sorted(span[1:] for span in pattern_spans(body))
    for start, end in [*taken, (len(body), len(body))]:
        part = body[free:start]
        first, last = free + len(part) - len(part.lstrip(_EDGES)), free + len(part.rstrip(_EDGES))
        if first < last and (7 <= len(_NOT_DIGIT.sub("", part)) <= 15 if kind == "phone" else "." in part):
            yield first, last
        free = max(free, end)


def shape_spans(texts: list[str], field: ShapeField) -> list[list[Span]]:
    """The spans of each text that the model finds, by start."""
    found: list[list[Span]] = [[] for _ in texts]
    rows = ((i, *w) for i, t in enumerate(texts) for w in windows(t))
    while some := list(islice(rows, 4096)):
        some.sort(key=lambda row: len(row[1]))  # those decoded together are filled up to the longest
        for low in range(0, len(some), 256):
            part = some[low : low + 256]
            states = field.decode([[t for t, _ in tokens] for _, tokens, _, _ in part])
            for k in np.flatnonzero(states.any(1)):
                i, tokens, own, end_own = part[k]
                j = 0
                while j < len(tokens):
                    first = j
                    j += 1
                    if not states[k, first]:
                        continue
                    while j < len(tokens) and STATES[states[k, j]].startswith("I"):
                        j += 1
                    if j <= own or first >= end_own:
                        continue  # a neighbouring window sees more of it
                    kind, start = STATES[states[k, first]][2:], tokens[first][1]
                    end = tokens[j - 1][1] + len(tokens[j - 1][0])
                    found[i] += [(kind, start + a, start + b) for a, b in sound_parts(kind, texts[i][start:end])]
    return [once(spans) for spans in found]


def once(spans: list[Span]) -> list[Span]:
    """Spans by start, without those that overlap an earlier or longer one."""
    kept: list[Span] = []
    for span in sorted(spans, key=lambda s: (s[1], -s[2])):
        if not kept or span[1] >= kept[-1][2]:
            kept.append(span)
    return kept


def find_spans(texts: list[str], field: ShapeField) -> Iterator[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text; the model adds only what no pattern span touches."""
    for text, more in zip(texts, shape_spans(texts, field)):
        base = pattern_spans(text)
        added = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        yield base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1])) if added else base


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, base and spans.

    Both are lists kind:start:end, comma-joined, by kind, then start; places count characters, end exclusive. base has
    what the patterns find, spans also what the model adds. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ShapeField())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(written(a), written(b)) for a, b in find_spans(batch.text.fillna("").tolist(), shared.value)]
            yield pd.DataFrame({"id": batch.id, "base": [x[0] for x in found], "spans": [x[1] for x in found]})

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"id {dict(docs.dtypes)[doc_id]}, base string, spans string").withColumnRenamed("id", doc_id)


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with every span of personal data in the text replaced by its kind in brackets; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(ShapeField())

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            plain = texts.fillna("").tolist()
            out = []
            for original, whole, (_, spans) in zip(texts, plain, find_spans(plain, shared.value)):
                parts, free = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= free:
                        parts += [whole[free:start], f"[{kind}]"]
                    free = max(free, end)
                out.append("".join([*parts, whole[free:]]) if spans else original)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(F.col(text)))
