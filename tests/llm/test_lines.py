import pytest

from logtape.llm import lines
from logtape.llm.lines import drop_recurring_lines, tree_lines, usual_words, usual_words_inside_tasks

SCHEMA = "doc_id long, text string, row string, template string"


def cleaned(rows, texts, **options):
    data = [(i, text, "x", "x") for i, text in enumerate(texts)]
    return {r.doc_id: r.text for r in drop_recurring_lines(rows(data, SCHEMA), **options).collect()}


def test_fields_of_short_lines_vary(rows):
    posted = ["Posted by Alice in Travel on Monday", "Posted by Bob in Food on Friday", "Posted by Carol in Sports on Sunday"]
    assert cleaned(rows, [f"Text number {'abc'[i]} here.\n{line}" for i, line in enumerate(posted)]) == {
        0: f"Text number a here.\n{posted[0]}", 1: "Text number b here.", 2: "Text number c here."}


def test_copies_of_a_line_with_other_words_share_its_template(rows):
    line = "one long line of many words that stands in a lot of documents with small changes".split()
    copies = [" ".join("changed" if at == i else word for at, word in enumerate(line)) for i in range(2, len(line))]
    found = cleaned(rows, [" ".join(line)] + copies)
    assert found == {0: " ".join(line), **{i + 1: "" for i in range(len(copies))}}


def test_unlike_lines_of_one_leaf_stay(rows):
    texts = ["The cat sat quietly under our old table", "The cat has eaten all of their fish", "The cat never came back from the woods",
             "The cat sleeps in a box of paper"]
    assert cleaned(rows, texts) == dict(enumerate(texts))
    texts = [f"From there {a} {b}" for a, b in zip("abcdefghijklmnop", "qrstuvwxyzabcdef")]
    assert cleaned(rows, texts) == dict(enumerate(texts))


@pytest.mark.parametrize("line, documents", [("All rights reserved.", 4), ("Read more", 8), ("Menu", 16), ("four words stand here", 2)])
def test_the_shorter_a_line_the_more_documents_it_needs(rows, line, documents):
    assert set(cleaned(rows, [line] * (documents - 1)).values()) == {line}
    assert list(cleaned(rows, [line] * documents).values()).count("") == documents - 1


def test_exact_number_of_documents(rows):
    line = "this whole line stands in some documents"
    assert set(cleaned(rows, [f"{line}\n{line}"] * 4, min_documents=5).values()) == {f"{line}\n{line}"}
    assert list(cleaned(rows, [line] * 5, min_documents=5).values()).count("") == 4


def test_odd_rows(rows):
    long = "\n".join(f"line {'x' * (i % 50 + 1)} {'y' * (i // 50 + 1)} of a very long text" for i in range(3000))
    same = (3, "this row is there twice\n\n", "x", "x")
    data = [(1, long, "x", "x"), (2, None, "x", "x"), same, same, (4, "", None, None), (None, "\tthis row  is there twice", "x", "x")]
    found = drop_recurring_lines(rows(data, SCHEMA)).collect()
    assert sorted(((r.doc_id or 9, r.text, r.lines, r.dropped_lines) for r in found), key=lambda r: r[0]) == [
        (1, long, 3000, 0), (2, None, 0, 0), (3, same[1], 3, 0), (3, same[1], 3, 0), (4, "", 1, 0), (9, "", 1, 1)]
    assert drop_recurring_lines(rows([], SCHEMA)).count() == 0


def test_words_of_small_leaves_are_not_shuffled(rows):
    data = [(leaf, line, at, (line * at) % 3, leaf * 100 + at) for leaf in range(4) for line in range(7) for at in range(5)]
    places = rows(data, "leaf long, line_id long, at int, word long, place long").repartition("leaf")
    columns = ["leaf", "line_id", "at", "word", "place", "lines", "usual"]
    inside = usual_words_inside_tasks(places).select(columns)
    assert inside._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(inside.collect()) == sorted(usual_words(places).select(columns).collect()) != []


def test_large_leaves_get_the_same_templates(rows, monkeypatch):
    texts = [f"Text {'abcd'[i]} starts here.\nPosted by {name} in Travel on {day}" for i, (name, day) in enumerate(
        [("Alice", "Monday"), ("Bob", "Friday"), ("Carol", "Sunday"), ("Bob", "Monday")])]
    small = cleaned(rows, texts)
    monkeypatch.setattr(lines, "LEAF_WORDS", 0)
    assert cleaned(rows, texts) == small != dict(enumerate(texts))


def test_only_the_session_decides_what_is_broadcast(rows, spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = tree_lines(rows([(i, "this line stands in both", "x", "x") for i in range(2)], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
