"""Erasing made-up users from small archives."""

import pytest

from dump_files import BAD, dump, entry, long, record_schema, text
from logtape.plans import erasure
from logtape.sources.archive import read_archive, read_archive_listing

VISIT = record_schema(("user_id", ["null", "string"]), ("n", "long"))
NUMBERED = record_schema(("user_id", "long"), ("tags", {"type": "map", "values": "double"}), name="Numbered")


def visit(key, user, n):
    return entry(key, (long(0) if user is None else long(1) + text(user)) + long(n), n)


@pytest.fixture
def archive(tmp_path):
    files = {
        "c/visits-0.dump": dump(VISIT, [visit("a", "ann", 1), visit("b", None, 2)], [visit("ann", "bob", 3), visit("ann ", "Ann", 4)]),
        "c/visits-1.dump": dump(VISIT, [visit("b", "bob", 1)]),
        "c/visits-2.dump": dump(VISIT, [visit("x", "ann", 1), visit("ann", None, 1)]),
        "d/visits-0.dump": dump(VISIT, [visit("ann", None, 7), visit("b", None, 8), BAD, visit("b", "ann", 9)]),
        "d/numbers é-0.dump": dump(NUMBERED, [entry("7", long(7) + b"\x00", -1), entry("ann", long(7) + b"\x00", 5)]),
        "c/_more-0.dump": dump(VISIT, [visit("ann", None, 1), visit("b", None, 2)]), "d/none-0.dump": dump(VISIT), "d/junk-0.dump": b"junk", "d/notes.txt": b"ann",
    }
    for name, content in files.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return files


def erase(spark, tmp_path, users, run):
    base = f"file:{tmp_path}/archive/"
    users = spark.createDataFrame([(u,) for u in users], "name string")
    rows = erasure.erase_users(read_archive_listing(spark, base), users, base, base, f"{tmp_path}/{run}").collect()
    return {r.path[len(base):]: (r.records, r.erased, r.rewritten) for r in rows}


def contents(spark, tmp_path):
    base = f"file:{tmp_path}/archive/"
    rows = read_archive(read_archive_listing(spark, base), base, "value_json").records.orderBy("path", "position").collect()
    return [(r.path[len(base):].replace("%20", " "), r.position, r.key, r.timestamp, r.value_json) for r in rows]


def test_listed_users_go_and_all_else_stays(spark, tmp_path, archive):
    before = contents(spark, tmp_path)
    found = erase(spark, tmp_path, ["ann", "ann", None, "7", "nobody"], "one")
    assert {name.replace("%20", " "): row for name, row in found.items()} == {
        "c/_more-0.dump": (1, 1, True), "c/visits-0.dump": (2, 2, True), "c/visits-1.dump": (1, 0, False), "c/visits-2.dump": (0, 2, True),
        "d/visits-0.dump": (1, 1, True), "d/numbers é-0.dump": (0, 2, True), "d/none-0.dump": (0, 0, False)}
    kept = [("c/_more-0.dump", 1), ("c/visits-0.dump", 1), ("c/visits-0.dump", 3), ("c/visits-1.dump", 0), ("d/visits-0.dump", 1)]
    expected = [row for row in before if row[:2] in kept]
    after = contents(spark, tmp_path)
    assert [(r[0], *r[2:]) for r in after] == [(r[0], *r[2:]) for r in expected]
    assert [r[1] for r in after] == [0, 0, 1, 0, 0]
    folder = tmp_path / "archive"
    for name in "c/visits-1.dump", "d/none-0.dump", "d/junk-0.dump", "d/notes.txt":
        assert (folder / name).read_bytes() == archive[name]
    unsearched = {(r.path.split("/")[-1], r.reason) for r in spark.read.parquet(f"{tmp_path}/one/unsearched").collect()}
    assert unsearched == {("junk-0.dump", "not_container"), ("notes.txt", "ignored_name"), ("visits-0.dump", "bad_record")}
    assert not [p for p in tmp_path.rglob("_passing-*")]
    assert not any(rewritten for _, _, rewritten in erase(spark, tmp_path, ["ann", "7"], "two").values())


def test_a_failure_leaves_the_archive_as_it_was(spark, tmp_path, archive, monkeypatch):
    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(erasure, "copy_file", fail)
    with pytest.raises(OSError):
        erase(spark, tmp_path, ["ann"], "one")
    files = [p for p in (tmp_path / "archive").rglob("*") if p.is_file()]
    assert {str(p.relative_to(tmp_path / "archive")): p.read_bytes() for p in files} == archive


def test_an_empty_archive(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    empty = spark.createDataFrame([], "path string, modification_time timestamp, length long, content binary")
    users = spark.createDataFrame([("ann",)], "name string")
    assert erasure.erase_users(empty, users, "/x/", f"{tmp_path}/archive/", f"{tmp_path}/report").count() == 0
