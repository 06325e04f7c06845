import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from logtape.llm.fill_in_middle import rearrange, rearrange_text, restore, restore_text


def by_slices(text, seed, rate, spm_rate):
    """The same example put together from slices of the text."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    drawn = hashlib.sha256(seed.encode()).hexdigest()
    a, b, chance, order = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= rate:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if order % 100 < spm_rate:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(alphabet="aé😀\n\r<>PSM ", max_size=60), st.integers(0, 10**6), st.sampled_from([0, 60, 100]))
def test_examples_equal_sliced_texts_and_can_be_undone(text, doc_id, rate):
    *facts, output = rearrange_text(text.encode(), f"7:{doc_id}", rate, 50)
    assert (*facts, output.decode()) == by_slices(text, f"7:{doc_id}", rate, 50)
    assert restore_text(output, facts[1]).decode() == text


def test_all_rows_are_kept(rows):
    texts = [None, "", "a <P> b", "one", "same\nrow", "same\nrow", "line\n" * 400_000] + [f"é{i}\nx\n\ny" for i in range(50)]
    data = [(i, text, "own", 5) for i, text in enumerate(texts)] + [(None, "no\nname", None, None), (4, "same\nrow", "own", 5)]
    docs = rows(data, "doc_id long, text string, output string, n int")
    found = restore(rearrange(docs)).collect()
    assert sorted(((r.doc_id, r.restored) for r in found), key=str) == sorted(((d[0], d[1] or "") for d in data), key=str)
    assert all(tuple(r)[1:6] == by_slices(r.restored, f"7:{r.doc_id}", 100, 50) for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert restore(rearrange(docs.limit(0))).count() == 0
