import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import personal_data

# All personal data below are made up for the tests.
CARD, IBAN = "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00"


def listed(text):
    return personal_data._listed(personal_data.find_personal_data(text))


def plain_base(text):
    """The first four kinds by the plain form of their patterns."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(span):
        return re.sub("[^0-9]", "", span)

    tests = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return ",".join(f"{name}:{m.start()}:{m.end()}" for name, pattern, valid in tests
                    for m in re.finditer(pattern, text) if valid(m[0]))


def test_first_kinds():
    assert listed("é ann@mail.example.com") == "email:2:22"
    assert listed("at 10.0.0.255, not 10.0.0.256") == "ip:3:13"
    assert listed(f"pay {CARD} or 4111 1111 1111 1112") == "card:4:23"
    assert listed("+49 (30) 1234-567 and +1 23") == "phone:0:17"


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b@c", "@", ".", "_", "-", " ", "  ", "1", "25", "255", "300", "0.0", "+", "+1", "(", ")",
                                 CARD, "4111-1111", "é", "x.y", "\n"]), max_size=25).map("".join))
def test_first_kinds_equal_their_plain_patterns(text):
    found = [x for x in personal_data.find_personal_data(text) if x[0] < personal_data.BASE]
    assert personal_data._listed(found) == plain_base(text)


def test_checksums():
    assert listed(f"to {IBAN} now") == f"iban:3:{3 + len(IBAN)}" and listed(IBAN.replace("89", "88")) == ""
    rng = random.Random(4)
    numbers = ["".join(rng.choices("0123456789", k=16)) for _ in range(2000)]
    assert 0.07 < sum(map(personal_data.passes_luhn, numbers)) / 2000 < 0.13


def test_context_decides_about_weak_shapes():
    assert listed("Amex 378282246310005") == "short_card:5:20" and listed("part 378282246310005") == ""
    assert listed("SSN 219-09-9999") == "security_number:4:15" and listed("SSN 666-09-9999") == listed("see 219-09-9999") == ""
    assert listed("Tel. 030 1234567") == "local_phone:5:16" and listed("pages 030 1234567") == ""
    near, far = (personal_data.find_personal_data(t)[0][3] for t in (f"Visa {CARD}", f"Visa {'x ' * 30}{CARD}"))
    assert near > far >= personal_data.LEAST_SCORE


def test_long_runs_take_linear_time():
    for run in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "1 " * 500_000, "+1 " * 300_000, "A1" * 500_000, "(1" * 300_000):
        personal_data.find_personal_data(run)


def test_odd_rows_and_redaction(spark):
    rows = [(1, "mail a@b.org", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (None, "w " * 60_000 + CARD, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _Found string")
    found = personal_data.scan_personal_data(docs)
    assert found.columns[:3] == docs.columns
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r.doc_id or 0, r.spans, r.base_sha256 == empty, r.n_email, r.n_card) for r in found.collect()) == [
        (0, "card:120000:120019", False, 0, 1), (1, "email:5:12", False, 1, 0), (2, "", True, 0, 0),
        (3, "", True, 0, 0), (3, "", True, 0, 0)]
    texts = [r.text for r in personal_data.redact_personal_data(docs).orderBy("doc_id").collect()]
    assert texts[0].endswith("w [card]") and texts[1:] == ["mail [email]", None, "", ""]
    assert personal_data.scan_personal_data(docs.limit(0)).count() == 0


def test_stored_documents(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    found = personal_data.document_personal_data(spark, sf_dir).collect()
    assert {r.doc_id: r.base_sha256 for r in found} == {i: hashlib.sha256(plain_base(t).encode()).hexdigest() for i, t in texts.items()}
    assert sum(r.n_email for r in found) > 0
