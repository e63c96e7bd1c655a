import re
from itertools import permutations
from math import factorial

from leadline.llm.audit import audit_filters, neighbour_swaps

FILTERS = "ABCDE"


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 2 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}
    return {name for name, fail in found.items() if fail}


def expected(rows, good, toxic):
    """Every order is run as such: each filter looks at what the ones before it left."""
    parts, out = {}, {}
    for i, part, text in rows:
        same = [j for j, _, other in rows if i is not None and j is not None and (other or "") == (text or "") and j < i]
        parts.setdefault(part or "", []).append((fails(text or "", bool(same)), i in good, i in toxic))
    for part, docs in parts.items():
        removed_in_all = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                removed_in_all[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return out


def test_all_orders_against_running_them(spark):
    """Made-up texts that fail different filters, with copies in several parts, and rows without id, part or text."""
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " $", "short", "Short", None, "", "a " * 300, "A " * 300, long.upper(), long.upper() + "|", "x" * 200_000,
             "no break " * 120, long + "\n", " \t " + long]
    rows = [(i, ["web", "mail", None][i % 3], texts[i % len(texts)]) for i in range(47)]
    rows += [(None, "web", long), (None, "web", long), (3, "mail", long), (3, "mail", long), (99, "", "x"), (-5, "one", long), (-5, "one", long)]
    good, toxic = set(range(0, 47, 2)), {1, 2, 3, 9, 99}
    docs = spark.createDataFrame([(i, p, t, 1, "h") for i, p, t in rows], "doc_id long, source string, text string, mask int, hash string")
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(100)] + [(0, 0, None), (None, 1, 1), (5000, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert found == expected(rows, good, toxic)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_swaps_visit_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for at in neighbour_swaps(n):
            order[at:at + 2] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == factorial(n) == 1 + sum(1 for _ in neighbour_swaps(n))
