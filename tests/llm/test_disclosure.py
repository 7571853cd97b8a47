"""Personal data by patterns against a plain search, and disclosing words on small made-up texts."""

from __future__ import annotations

import random
import re

from lakesync.llm import disclosure

PLAIN = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    found = []
    for nth, (kind, pattern) in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), nth, m.end(), kind))
    return sorted(found)


def sanitised(spark, texts, schema="doc_id long, text string, entities int, terms int"):
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], schema)
    return {r.doc_id: r for r in disclosure.sanitise(rows).collect()}


def test_personal_data_equals_a_plain_search(spark):
    pick = random.Random(4)
    # Made-up addresses and numbers, and pieces that are almost some.
    pieces = ["a.b@c-d.example.com", "x@y", "_q%@z.org", "@", ".", "..", "10.0.0.255", "1.2.3.256", "007.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111",
              "4111111111111111", "12", "0" * 14, "+1 (555) 010-2030", "+44..7", "+", "é", "𝄞", " ", "\n", "-", "word", "3.", "+1 555 0100 99 x"]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(14))) for _ in range(3000)] + ["1 " * 9000, "a" * 50_000 + "@", "5." * 900, None]
    found = sanitised(spark, texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.nth, s.end, s.kind) for s in found[i].spans if s.kind != "term"] == plain_search(text or ""), text


def test_words_that_disclose_an_entity_are_replaced_and_copies_prove_nothing(spark):
    fill = "the work of this and that was done by all in one long day at sea".split()
    pick = random.Random(5)

    def prose(n=12):
        return " ".join(pick.choice(fill) for _ in range(n))

    # Made-up people: each text about one holds the address and the name in other words.
    texts = [f"{prose()} Ravenhill {prose()} r.h@example.com {prose()}" for _ in range(12)]
    texts += [f"once Ravenhill {prose()}"] + [f"{prose()} Sometimes {prose()} r.h@example.com" for _ in range(4)] + [f"Sometimes {prose()}" for _ in range(3)]
    texts += ["an odd Quillon text with q@example.com"] * 20 + [prose() for _ in range(400)]
    found = sanitised(spark, texts)
    assert found[0].sanitised == texts[0].replace("Ravenhill", "").replace("r.h@example.com", "<email>")
    assert found[12].sanitised == texts[12].replace("Ravenhill", "") and [s.kind for s in found[12].spans] == ["term"]
    assert found[13].sanitised == texts[13].replace("Sometimes", "<name>").replace("r.h@example.com", "<email>")
    assert found[20].sanitised == "an odd Quillon text with <email>"
    assert all(not found[i].spans for i in range(40, len(texts)))


def test_empty_table_and_places_in_long_texts(spark):
    assert disclosure.sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "é 1.1.1.1 " * 2000
    found = sanitised(spark, [text])[0]
    assert [(s.start, s.end) for s in found.spans] == [(10 * i + 2, 10 * i + 9) for i in range(2000)]
    assert found.sanitised == "é <ip> " * 2000
