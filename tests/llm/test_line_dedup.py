import random
import re

from decanter.llm import line_dedup
from decanter.llm.line_dedup import drop_repeated_lines


def plainly(docs):
    """Texts without what an earlier document has, by a table of all windows."""
    first, cut = {}, []
    for doc, text in docs:
        units = (text or "").encode().decode("latin-1")
        lines = list(re.finditer(line_dedup._LINE, units, re.A))
        windows = [tuple(x[1] for x in lines[i : i + 3]) for i in range(max(1, len(lines) - 2))] if lines else []
        for i, window in enumerate(windows):
            first[window] = min(first.get(window, (doc, i)), (doc, i))
        cut.append((doc, text, lines, windows))
    out = []
    for doc, text, lines, windows in cut:
        gone = {i + k for i, window in enumerate(windows) if first[window] != (doc, i) for k in range(3)}
        left = "".join(x[0] for i, x in enumerate(lines) if i not in gone).encode("latin-1").decode()
        out.append((doc, left if gone else text))
    return sorted(out, key=str)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abdeglnorstuy", k=rng.randint(2, 9))) for _ in range(n))


def test_matches_a_table_of_all_windows(documents, corpus):
    rng = random.Random(1)
    shared = [sentence(rng, 60) for _ in range(5)]
    rows = [(i, f"{sentence(rng, rng.randint(0, 40))} {rng.choice(shared)}\n{sentence(rng, 30)}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "short"), (103, "short"), (104, shared[0] * 300), (105, "x" * 100_000), (106, "  \n ")]
    for docs, table in ((rows, documents(rows)), corpus):
        got = drop_repeated_lines(table)
        assert got.columns == table.columns
        assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == plainly(docs)
        assert got.where("n_chars != length(text)").count() == 0


def test_passages_in_the_middle_of_sentences_are_cut(documents):
    rng = random.Random(2)
    rows = []
    for i in range(50):
        passage = sentence(rng, 70)
        rows += [(2 * i + k, f"{sentence(rng, rng.randint(5, 90))} {passage} {sentence(rng, 50)}") for k in range(2)]
    cut = {r.doc_id: r.n for r in drop_repeated_lines(documents(rows), count="n").collect()}
    assert all(cut[i] == 0 for i in range(0, 100, 2))
    assert sum(cut[i] > 0 for i in range(1, 100, 2)) >= 48


def test_passages_are_cut_at_every_offset_and_in_every_script(documents):
    rng = random.Random(4)
    # Made-up text: random letters of each script, with and without spaces.
    def spaced(letters):
        return lambda n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n // 6))

    def run_on(first, last):
        return lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))

    scripts = [spaced("abcdefghilmnoprstuvwy"), spaced("абвгдежзиклмнопрстуфхцчшыья"), spaced("אבגדהוזחטיכלמנסעפצקרשת"),
               run_on(0x4E00, 0x9FA5), run_on(0x3042, 0x3093), run_on(0x0E01, 0x0E2E)]
    for write in scripts:
        passage, gap = write(330), " " if " " in write(60) else ""
        rows = [(i, write(200)[:i + 20] + gap + passage + gap + write(150)) for i in range(80)]
        cut = {r.doc_id: (r.n, r.text) for r in drop_repeated_lines(documents(rows), count="n").collect()}
        assert cut[0] == (0, rows[0][1])
        middle = passage[120:200]
        assert all(n and middle not in text for n, text in list(cut.values()) if text != rows[0][1])


def test_short_texts_are_cut_where_they_repeat(documents):
    rows = [(1, "yes"), (2, "yes"), (3, "yes!"), (4, "yes"), (5, "a line.\nand another."), (6, "a line.\nand another."),
            (7, "a line."), (8, "and another.")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == dict(rows) | {2: "", 4: "", 6: ""}


def test_repeated_ids_and_empty_tables(documents):
    text = sentence(random.Random(3), 80)
    same = drop_repeated_lines(documents([(1, text), (1, text), (None, text)])).collect()
    assert sorted(r.text for r in same if r.doc_id == 1) in ([text, text], ["", ""])
    assert drop_repeated_lines(documents([])).count() == 0
