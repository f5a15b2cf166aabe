import hashlib
import random
import re

from decanter.llm.secret_scan import find_secrets

FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def known_forms(text):
    found = [(m.start(), k, m.end()) for k, (form, real) in enumerate(FORMS.values())
             for m in re.finditer(form, text or "", re.A) if real(m)]
    return [(list(FORMS)[k], start, end) for start, k, end in sorted(found)]


def check(docs, found):
    want = []
    for doc, text in docs:
        own = known_forms(text)
        kinds = [kind for kind, _, _ in own]
        named = ",".join(f"{kind}:{start}:{end}" for kind, start, end in own)
        want.append((doc, *(kinds.count(k) for k in FORMS), hashlib.sha256(named.encode()).hexdigest()))
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(want, key=str)


def test_known_forms(documents, corpus):
    # All credentials here are made up for the test.
    rows = [(1, None), (2, ""), (3, "password: hunter22 and API_KEY='abc.def=1' secret=short"), (4, "token=token=abcdefgh"),
            (5, "AKIA" + "Q7" * 8 + " AKIAAKIA" + "Z" * 16 + " akia"), (6, "deadbeef" * 3 + "g" + "0" * 23), (7, "é😀 passwd = 'abcdef'"),
            (8, "ſecret=abcdefg toKen=abcdefg"), (9, "secret: " + "x" * 100_000), (10, "api_key: password: abcdefgh"), (3, "again")]
    found = find_secrets(documents(rows)).collect()
    check(rows, found)
    assert {r.doc_id: r.spans for r in found}[7] == "assign:3:19"
    check(corpus[0], find_secrets(corpus[1]).collect())
    assert find_secrets(documents([])).count() == 0


def test_random_strings_are_found_and_words_are_not(documents):
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda: "".join(rng.choices(letters, k=40))  # made up for the test
    rows = [(i, f"the value {key()} is set") for i in range(60)]
    rows += [(100 + i, "see documentation/installation/configuration_reference_of_the_thing and internationalisation_"
              + "settings" * (i % 3)) for i in range(200)]
    spans = {r.doc_id: r.spans for r in find_secrets(documents(rows)).collect()}
    assert sum(spans[i] == "random:10:50" for i in range(60)) >= 55
    assert not any(spans[i] for i in range(100, 300))


def test_upper_case_hex_and_short_keys_are_found(documents):
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # All keys are made up for the test.
    forms = [("0123456789ABCDEF", 32), ("0123456789ABCDEF", 64), (letters, 20), (letters, 24), (letters, 32)]
    rows = [(1000 * k + i, f"the value {''.join(rng.choices(form, k=n))} is set") for k, (form, n) in enumerate(forms)
            for i in range(50)]
    words = "get user Account http Response 2024 list_of settings/ main- Error code v2 DEFAULT_ TIMEOUT_ Path 100 index".split()
    plain = [(10_000 + i, "see " + "".join(rng.choices(words, k=rng.randint(5, 9)))) for i in range(2000)]
    spans = {r.doc_id: r.spans for r in find_secrets(documents(rows + plain)).collect()}
    for k, (_, n) in enumerate(forms):
        assert sum(spans[1000 * k + i] == f"random:10:{10 + n}" for i in range(50)) >= 42, (k, n)
    assert sum(bool(spans[i]) for i, _ in plain) <= 5
