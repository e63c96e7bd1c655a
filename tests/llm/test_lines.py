from collections import defaultdict

from leadline.llm.lines import LineRuns, drop_repeated_lines
from leadline.session import new_run_id, shared_path
from tests.llm.texts import ODD_TEXTS, table

NOTICE = "  This Notice stands under every page\t"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def expected(texts, min_chars, min_docs):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_against_a_table_of_all_lines(spark):
    texts = ODD_TEXTS + [f"{NOTICE}\nown line {i} of this page, quite long\nshort\n{NOTICE.strip().upper()}" for i in range(7)]
    texts += ["a line that only two documents hold"] * 2 + ["É line with an accent that counts", "é line with an accent that counts"] * 2
    texts += ["\n".join(["the very same line again and again"] * 40)] * 3
    found = drop_repeated_lines(table(spark, texts))
    assert found.columns == ["doc_id", "text", "shard", "matches", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == expected(texts, 20, 3)


def test_rows_without_id_and_repeated_ids_keep_their_own_text(spark):
    rows = [(None, NOTICE), (1, NOTICE), (1, f"first\n{NOTICE}"), (2, NOTICE), (3, NOTICE)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, NOTICE), (1, ""), (1, "first"), (2, ""), (3, NOTICE)]


def test_runs_are_merged_as_they_pile_up(spark):
    runs = LineRuns(spark, shared_path(spark, "line-runs", new_run_id()), fanout=3)
    for batch in range(10):
        runs.add(table(spark, [NOTICE, f"line {batch} of a batch, long enough"], 10 * batch))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [r.last_id for r in runs.repeated(10).collect()] == [90]
    assert runs.repeated(11).count() == 0


def test_no_documents(spark):
    assert drop_repeated_lines(table(spark, ["x"]).limit(0)).count() == 0
