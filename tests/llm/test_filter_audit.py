"""The filter audit against a plain loop over documents and orders. All texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from ketframe.llm.filter_audit import failure_cells, interaction_table


def brute_force(docs, labels):
    smallest = {}
    for d, text, _ in docs:
        if d is not None:
            smallest[text or ""] = min(d, smallest.get(text or "", d))
    seen = []
    for d, text, lang in docs:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in smallest and (d is None or d > smallest[text])}
        mine = [x for x in labels if x[0] == d and d is not None]
        seen.append((lang or "", {f for f in fails if fails[f]}, any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    rows, totals = {}, Counter()
    for part in {s[0] for s in seen}:
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                c = Counter()
                for _, fails, good, toxic in (s for s in seen if s[0] == part):
                    gone = bool(fails & set(order[:step]))
                    c["kept"] += not gone and f not in fails
                    c["removed"] += (now := not gone and f in fails)
                    c["redundant"] += gone and f in fails
                    c["unique_fails"] += fails == {f}
                    c["good_lost"] += now and good
                    c["toxic_lost"] += now and toxic
                rows[part, "".join(order), step + 1] = c
                totals[part, f] += c["removed"]
    return {(p, o, s): (*[c[m] for m in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")], totals[p, o[s - 1]])
            for (p, o, s), c in rows.items()}


def test_every_order_and_step_equals_a_plain_loop(spark):
    r = random.Random(4)
    kinds = ["word " * 250, " ".join(f"w{i}" for i in range(220)), " ".join(f"W{i}X" for i in range(210)), "a & b", None, "", "\x1c \x0b", "short text",
             " ".join(f"é{i}" for i in range(200)) + " |", "LOUD " * 300]
    docs = [(i, r.choice(kinds), r.choice(["en", "de", None, ""])) for i in range(80)] + [(3, "short text", "en"), (3, "short text", "en"), (None, "a & b", "de")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 90, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs_df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, words int")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = interaction_table(failure_cells(docs_df, labels_df), "ABCDE").collect()
    assert {(x["part"], x["filter_order"], x["step"]): tuple(x)[3:] for x in got} == brute_force(docs, labels)
    assert len(got) == 600 * 3


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert interaction_table(failure_cells(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")), "ABCDE").count() == 0
