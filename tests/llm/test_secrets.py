import base64
import hashlib
import random

from shelfwise.llm import secrets

# All credentials below are made up for the tests.
RNG = random.Random(11)
HEX40 = "".join(RNG.choice("0123456789abcdef") for _ in range(40))
BASE64 = base64.b64encode(RNG.randbytes(33)).decode()
ACCESS = "AKIA" + "Q7Z2" * 4


def listed(text):
    return secrets._listed(secrets.find_secrets(text))


def test_patterns():
    assert listed(f'é Token = "{HEX40}" x') == "assign:2:51,hex:11:51"
    assert listed(f"key {ACCESS}") == "access:4:24"
    assert listed("password: short") == "" and listed("API_KEY=abcdef") == "assign:0:14"
    assert listed("paſſword: abcdefgh") == ""
    assert listed("AKIA1234 " + "a" * 23) == "" and listed("a" * 24) == "hex:0:24"
    assert listed("secret = abc secret = abcdef") == "assign:13:28"


def test_random_strings_are_told_from_language():
    assert listed(f"see {BASE64} there") == f"random:4:{4 + len(BASE64)}"
    for text in ("internationalization-of-configuration-2024", "212-3465-6597-8924-0212-3465-65978",
                 "zzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "AB12" * 9, "Donaudampfschifffahrtsgesellschaft",
                 "docs/reference/2024/getting-started-with-tables"):
        assert listed(text) == ""


def test_most_random_strings_are_found_and_few_identifiers():
    rng = random.Random(3)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)]
    assert sum(bool(secrets.find_secrets(k)) for k in keys) > 270
    words = ["table", "index", "value", "order", "left", "river", "stone", "house", "green", "night"]
    names = ["_".join(rng.choices(words, k=5)) + str(rng.randrange(100)) for _ in range(300)]
    assert sum(bool(secrets.find_secrets(k)) for k in names) == 0


def test_keys_in_paths_and_of_letters_or_digits_only():
    rng = random.Random(5)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet, size in ((letters + letters.upper() + digits, 40), (letters + letters.upper(), 40), (letters, 80)):
        keys = ["".join(rng.choices(alphabet, k=size)) for _ in range(100)]
        assert sum(listed(f"https://example.com/my_app/{k}") == f"random:27:{27 + size}" for k in keys) > 85
    assert secrets.infer_encoding("3141592653589793238462")[0] == digits
    words = ["table", "index", "value", "order", "left", "river", "stone", "house", "green", "night"]
    for join in ("".join, lambda w: "".join(map(str.title, w)), "/my_".join):
        assert not any(secrets.find_secrets(join(rng.choices(words, k=6))) for _ in range(300))


def test_odd_rows_and_redaction(spark):
    rows = [(1, f"a {ACCESS} b", "x", 5), (2, None, "x", 5), (3, "", "x", 5), (3, "", "x", 5), (None, "w " * 60_000 + HEX40, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    found = sorted((r.doc_id or 0, r.spans, r.base_sha256) for r in secrets.scan_secrets(docs).collect())
    digest = {s: hashlib.sha256(s.encode()).hexdigest() for s in ("", "access:2:22", "hex:120000:120040")}
    assert found == [(0, s := "hex:120000:120040", digest[s]), (1, s := "access:2:22", digest[s]),
                     (2, "", digest[""]), (3, "", digest[""]), (3, "", digest[""])]
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    texts = [r.text for r in clean.collect()]
    assert texts[:4] == ["a [access] b", None, "", ""] and texts[4].endswith("w [hex]")
    assert secrets.scan_secrets(docs.limit(0)).count() == 0
