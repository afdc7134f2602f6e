"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written by the book; these spans always count.
People also write addresses and numbers in other ways, such as
"ann (at) mail (dot) com". Loose patterns propose such spans, many of them
wrong and some overlapping, and boosted trees judge each by its format and the
words around it. For each kind, a threshold on held-out examples keeps the
share of false finds low.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.boosted_trees import BoostedTrees
from cohortspark.llm.tables import in_share

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCS = 3_000
#: Least share of true finds among the spans that the trees add.
PRECISION = 0.98

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits does, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double, less 9 above 9."""
    doubled = (2 * int(d) - 9 * (d > "4") for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, in order of their start."""
    found, done = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            before = text[done : m.start()]
            start = done + len(before.rstrip(LOCAL))
            if start < m.start():
                found.append((start, 0, m.end()))
                done = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 11 and 12 <= len(number := digits(m.group())) <= 19 and passes_luhn(number):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m.group())) <= 15]
    return sorted(found)


AT = re.compile(r" ?@ ?| ?[(\[{] ?(?:at|a|@) ?[)\]}] ?| (?:at|AT) ")
NAME = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}$")
HOST = re.compile(r"[\w-]{1,63}+(?:(?: ?[(\[{] ?(?:dot|\.) ?[)\]}] ?|\.| (?:dot|DOT) | \. )[\w-]{1,63}+)++")
REGION = re.compile(r"(?<![\w+])\(?[0-9][0-9 ()\[\].,:/_-]{5,}[0-9](?!\w)")
LOOSE = (
    (1, re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?[(\[]?\.[)\]]? ?[0-9]{1,3}){3}(?![\w])")),
    (2, re.compile(r"(?<!\w)[0-9]{12,19}(?!\w)")),
    (2, re.compile(r"(?<!\w)[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){3}(?!\w)")),
    (3, re.compile(r"(?<!\w)\(?0[0-9]{1,5}\)?[ /.-]{0,3}[0-9](?:[ .-]?[0-9]){4,11}(?!\w)")),
    (3, re.compile(r"(?<!\w)\(?[0-9]{3}\)?[ /.-]{1,2}[0-9]{3}[ .-][0-9]{4}(?!\w)")),
)


def loose_spans(text: str) -> set[Span]:
    """Whatever may be personal data; spans can overlap."""
    found = set()
    for m in AT.finditer(text):
        name, host = NAME.search(text[max(0, m.start() - 65) : m.start()]), HOST.match(text, m.end())
        if name and host:
            found.add((m.start() - len(name.group()), 0, host.end()))
    for region in REGION.finditer(text):
        for kind, pattern in LOOSE:
            found |= {(m.start(), kind, m.end()) for m in pattern.finditer(text, region.start(), region.end())}
    return found


#: Words that announce each kind, and words that announce other numbers.
CUES = [re.compile(rf"\b(?:{words})", re.I) for words in (
    "e-?mail|mail|contact|write|reach", "ip|server|host|gateway|address", "card|visa|credit|debit|pay", "tel|phone|call|fax|mobile|cell|whatsapp",
    "order|invoice|isbn|version|release|page|part|item|ref|serial|id|no|price|total|date|section",
)]
DATE = re.compile(r"(?:19|20)[0-9]{2}[-/. ][01]?[0-9][-/. ][0-3]?[0-9]|[0-3]?[0-9][-/. ][0-3]?[0-9][-/. ](?:19|20)[0-9]{2}")


def described(text: str, span: Span) -> list[float]:
    """Format and context of a span as numbers."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    groups = re.findall("[0-9]+", own) or [""]
    number, separators = "".join(groups), set(re.sub(r"\w", "", own))
    return [
        kind, end - start, len(number), len(groups), max(map(len, groups)), min(map(len, groups)), len(separators),
        passes_luhn(number) if number else 0, len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups),
        own.startswith(("0", "(0")), "(" in own, "@" in own, own.count(" "), own.count("."), len(re.findall(r"\bdot\b", own, re.I)),
        len(re.search(r"\w*$", own).group()), bool(re.search(r"[(\[{]", own)), bool(DATE.search(own)),
        bool(CUES[kind].search(before)), bool(CUES[4].search(before)), sum(c.isdigit() for c in before[-15:] + after[:15]),
        before[-1:].isspace() or not before, before[-1:] in "#$€£=:\"'/" and bool(before), after[:1].isalnum() or after[:1] in "%€$/",
    ]


def written(rng: Random, shape: str) -> str:
    """``shape`` with a random digit for each 9 and a random small letter for each x."""
    return re.sub("[9x]", lambda m: rng.choice("0123456789" if m.group() == "9" else "abcdefghijklmnopqrstuvwxyz"), shape)


def made_up(rng: Random, kind: int) -> str:
    """An invented address or number in one of the ways people write it, against the strict patterns."""
    if kind == 0:
        at, dot = rng.choice([(" (at) ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" at ", " dot "), (" @ ", "."), ("@", " dot "), ("(at)", "(dot)")])
        name = written(rng, rng.choice(["xxxxx", "xxx.xxxxxx", "xxxxx99", "x.xxxxxxx"]))
        return name + at + written(rng, rng.choice(["xxxx", "xxxxxxxx", "mail9"])) + dot + rng.choice(["com", "org", "net", "de", "fr"])
    if kind == 1:
        return rng.choice(["[.]", "(.)", " . ", "[.]"]).join(str(rng.randrange(1, 256)) for _ in range(4))
    if kind == 2:
        number = written(rng, "499999999999999")
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return rng.choice([".", "/", " - ", "_", "  "]).join(number[k : k + 4] for k in range(0, 16, 4))
    return written(rng, rng.choice(["099 9999999", "0999/999999", "(099) 9999-9999", "0999-9999999", "999-999-9999", "(999) 999-9999", "0099 99 9999999", "09 99 99 99 99"]))


ANNOUNCED = ("e-mail: ", "write to "), ("IP address ", "server "), ("card number ", "credit card: "), ("tel. ", "call ", "phone: ", "fax ")
#: Numbers and phrases that are nobody's personal data.
HARMLESS = (
    "2099-09-19 19:09", "09.09.2019", "order 9999999999", "no. 0999999999", "ISBN 978-9-99-999999-9", "version 9.99.9.9", "999,999,999.99", "page 99-999",
    "9999999999999999", "9999 9999 9999 9999", "099.999.999", "2019 2020 2021 2022", "999 999 9999 999", "ref 099-99999999", "part 0999 99999", "99.99.99.999.9",
    "met at xxxxx. Xxx", "at xxxx.xxx", "open at 9.99", "look at xxxxx dot xxx", "0.9999999999", "section 9.9.9.9", "0999999999999", "09:99:99 09:99:99",
)


def examples(texts: list[str], seed: int = 5) -> Iterator[tuple[int, list[float], int]]:
    """(text number, description, label) of loose spans, after invented data or harmless numbers went into each text at a random word.

    A span that is exactly the invented one is true; all others that no strict pattern finds are not.
    """
    rng = Random(seed)
    for k, text in enumerate(texts):
        words = text.split(" ")
        at, kind, good = rng.randrange(len(words) + 1), rng.randrange(4), rng.random() < 0.5
        cue = rng.choice(ANNOUNCED[kind]) if rng.random() < (0.6 if good else 0.1) else ""
        item = made_up(rng, kind) if good else written(rng, rng.choice(HARMLESS))
        before = "".join(w + " " for w in words[:at]) + cue
        text = before + item + rng.choice([" ", ". ", ", "]) + " ".join(words[at:])
        marks, true = covered(len(text), strict_spans(text)), (len(before), kind, len(before) + len(item))
        for span in sorted(loose_spans(text)):
            if not any(marks[span[0] : span[2]]):
                yield k, described(text, span), int(good and span == true)


def covered(length: int, spans: list[Span]) -> bytearray:
    """A 1 for each character of a text of ``length`` that lies in a span."""
    marks = bytearray(length)
    for start, _, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


class Detector:
    """Boosted trees on described spans, with a threshold for each kind. Few ``texts`` are used several times."""

    def __init__(self, texts: list[str], precision: float = PRECISION) -> None:
        texts = texts or [""]
        text, x, y = (np.array(c, float) for c in zip(*examples(texts * -(-TRAINING_DOCS // len(texts)))))
        held = text % 3 == 0
        self.trees = BoostedTrees(x[~held], y[~held])
        score, y, kind = self.trees.probabilities(x[held]), y[held], x[held][:, 0]
        self.thresholds = [self.threshold(score[kind == k], y[kind == k], precision) for k in range(len(KINDS))]

    @staticmethod
    def threshold(scores: np.ndarray, truth: np.ndarray, precision: float) -> float:
        """The least score from which on at least ``precision`` of the held-out spans are true; infinite if there is none."""
        order = np.argsort(-scores, kind="stable")
        last = np.r_[np.diff(scores[order]) != 0, True][: len(order)]  # equal scores stand or fall together
        good = np.flatnonzero(last & (np.cumsum(truth[order]) >= precision * np.arange(1, len(order) + 1)))
        return max(0.5, float(scores[order][good[-1]])) if len(good) else np.inf

    def spans(self, texts: list[str | None]) -> list[list[tuple[Span, float | None]]]:
        """For each text its spans by start and kind, with a score for those that the trees have added."""
        out, loose, marks = [], [], {}
        for k, text in enumerate(texts):
            strict, more = strict_spans(text or ""), loose_spans(text or "")
            out.append([(s, None) for s in strict])
            if more:
                marks[k] = covered(len(text), strict)
                loose += [(k, s) for s in sorted(more) if not any(marks[k][s[0] : s[2]])]
        if loose:
            scores = self.trees.probabilities(np.array([described(texts[k], s) for k, s in loose], float))
            for i in np.argsort(-scores, kind="stable"):
                k, (start, kind, end) = loose[i]
                if scores[i] >= self.thresholds[kind] and not any(marks[k][start:end]):
                    marks[k][start:end] = b"\1" * (end - start)
                    out[k].append((loose[i][1], float(scores[i])))
        return [sorted(spans, key=lambda s: s[0]) for spans in out]


def learn_detector(docs: DataFrame, most_docs: int = TRAINING_DOCS, passage: int = 2_000) -> Detector:
    """A detector whose examples stand in a random passage of about ``most_docs`` texts of ``docs``."""
    texts = docs.select("doc_id", "text").where("text is not null")
    start = F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.length("text") - passage, F.lit(1)))
    sample = texts.where(in_share(F.col("doc_id"), most_docs / max(1, texts.count()))).select(
        F.col("text").substr((1 + start).cast("int"), F.lit(passage)).alias("text"))
    return Detector(sorted(r.text for r in sample.collect()))


def finder(detector: Detector) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        rows = detector.spans(texts.to_pylist())
        return pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b, "score": score} for (a, k, b), score in spans] for spans in rows],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))

    return find


def personal_data(docs: DataFrame, detector: Detector | None = None) -> Column:
    """Spans of personal data in the column ``text`` of ``docs``: kind, start, end (exclusive) and score, in code points.

    The score is null for spans of strict patterns. Null and empty texts have
    no spans. Without a ``detector``, one is learned from ``docs``.
    """
    schema = "array<struct<kind: string, start: int, end: int, score: double>>"
    return F.arrow_udf(finder(detector or learn_detector(docs)), schema)("text")


def masker(detector: Detector) -> Callable[[pa.Array], pa.Array]:
    def mask(texts: pa.Array) -> pa.Array:
        texts, out = texts.to_pylist(), []
        for text, spans in zip(texts, detector.spans(texts)):
            parts, done = [], 0
            for (start, kind, end), _ in spans:
                if start >= done:
                    parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if spans else text)
        return pa.array(out, pa.string())

    return mask


def redacted(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """``docs`` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of personal data; overlapping spans become one."""
    return docs.withColumn("text", F.arrow_udf(masker(detector or learn_detector(docs)), "string")("text"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of ``docs`` (doc_id, text).

    Counts and ``base_sha256`` cover the spans of strict patterns, ``spans``
    all. Spans are written kind:start:end and joined by commas. Rows that
    repeat an id stay rows of their own. An empty table gives no rows.
    """
    found = docs.select("doc_id", personal_data(docs).alias("found"))
    base = F.filter("found", lambda s: s.score.isNull())

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("base", base).select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
