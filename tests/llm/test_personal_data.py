"""Personal data: strict patterns against plain regular expressions, held-out accuracy of the added spans."""

import hashlib
import random
import re

import numpy as np

from cohortspark.llm import personal_data

from .rows import documents, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for k, digit in enumerate(reversed(number)):
        double = int(digit) * (1 + k % 2)
        total += double // 10 + double % 10
    return total % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            n = re.sub(r"\D", "", m.group())
            good = {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m.group().split(".")),
                    "card": lambda: 12 <= len(n) <= 19 and luhn(n), "phone": lambda: 9 <= len(n) <= 15}[kind]()
            if good:
                found.append((m.start(), order, m.end()))
    return sorted(found)


def test_strict_patterns_on_random_strings():
    rng = random.Random(8)
    for letters in ("a.@-b", "0123456789.", "0123456789 -", "0123456789+ ().-", "1.@+a é"):
        for _ in range(4000):
            text = "".join(rng.choices(letters, k=rng.randrange(60)))
            assert personal_data.strict_spans(text) == plain_spans(text), text


def test_long_runs_are_read_once():
    for unit in ("a", "1", "1.", "+1 ", "@", "a@", "1 ", "(", "at ", "1_", "@a.", "0"):
        text = unit * (300_000 // len(unit))
        personal_data.strict_spans(text)
        personal_data.loose_spans(text)


def test_other_ways_of_writing_are_found_in_unseen_texts():
    rng = random.Random(9)
    detector = personal_data.Detector([prose(rng, 80) for _ in range(2500)])
    rows = list(personal_data.examples([prose(rng, 80) for _ in range(1500)], seed=77))
    x, y = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])
    taken = detector.trees.probabilities(x) >= np.array(detector.thresholds)[x[:, 0].astype(int)]
    assert (taken & (y == 1)).sum() > 0.9 * y.sum() and (taken & (y == 0)).sum() < 0.03 * taken.sum()


def test_report_and_redaction(spark):
    rng = random.Random(10)
    # All addresses and numbers are invented.
    texts = {
        1: "é write to ann@mail.example or call +1 (017) 555-7713 now",
        2: "pay with 4111 1111 1111 1111 from 10.0.0.255, not 10.0.0.256 or 4111 1111 1111 1112",
        3: None, 4: "", 5: "nothing at all here", 6: "write to ann.lee (at) mail (dot) com please",
    }
    rows = [(i, t, "s") for i, t in texts.items()] + [(100 + k, prose(rng, 60), "s") for k in range(2000)] + [(1, texts[1], "s"), (None, "a@b.c " * 30_000, "s")]
    docs = documents(spark, rows)
    found = personal_data.personal_data_report(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert (by_id[1].n_email, by_id[1].n_phone, by_id[1].n_ip, by_id[1].n_card) == (1, 1, 0, 0)
    assert by_id[1].spans == "email:11:27,phone:36:53"
    assert by_id[2].spans == "card:9:28,ip:34:44" and by_id[None].n_email == 30_000
    assert all(by_id[i].spans == "" and by_id[i].base_sha256 == hashlib.sha256(b"").hexdigest() for i in (3, 4, 5))
    assert by_id[6].spans == "email:9:36" and by_id[6].n_email == 0
    masked = personal_data.redacted(docs)
    assert masked.columns == docs.columns
    masked = {r.doc_id: r.text for r in masked.where("doc_id < 7").collect()}
    assert masked == texts | {
        1: "é write to [EMAIL] or call [PHONE] now", 6: "write to [EMAIL] please",
        2: "pay with [CARD] from [IP], not 10.0.0.256 or 4111 1111 1111 1112"}
    assert personal_data.personal_data_report(documents(spark, [])).count() == 0
