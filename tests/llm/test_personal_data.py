"""Personal data in texts. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.personal_data import find, luhn, mod97, personal_data
from tests.llm.samples import documents, odd_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def by_patterns(text: str) -> list[tuple]:
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if confirmed(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


PIECES = ["a", "Z9", "@", ".", "_", "-", " ", "+", "(", ")", "1", "25", "255", "256", "4111 1111 1111 1111", "4111-1111-1111-1112", "é", "+1 (555) 010-9999", "x@y.zz", "10.0.0.1", "\n"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_sure_kinds_are_what_the_patterns_match(text):
    assert [s[:3] for s in find(text) if s.kind in PLAIN] == by_patterns(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82 WEST 1234 5698 7654 32") and not mod97("GB83 WEST 1234 5698 7654 32")


def test_nearby_words_decide_on_weak_spans():
    assert [s.kind for s in find("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert find("part 219-09-9999 fits") == []
    assert [s.kind for s in find("her SSN is 219-09-9999")] == ["ssn"]
    assert [s.kind for s in find("call 555 010 9999")] == ["local_phone"]
    assert find("card 4111111111111111")[0].score > find("order 4111111111111111")[0].score


def test_accounts_end_where_their_checksum_holds():
    for number in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"):
        for after in (" BIC COBADEFFXXX", " I said", " 2024 A", ", thanks", ""):
            assert [s[:3] for s in find(f"to {number}{after}")] == [("iban", 3, 3 + len(number))]
    assert find("to DE89370400440532013000X") == []


def test_counts_and_digests(spark):
    text = "é: ann@mail.example, 10.0.0.1 and +1 555 010 9999"
    row = personal_data(documents(spark, [text])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 1)
    assert row.spans == "email:3:19,ip:21:29,phone:34:49"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_odd_rows(spark):
    rows = personal_data(odd_documents(spark)).collect()
    assert len(rows) == 8 and all(r.spans == "" for r in rows)
    assert personal_data(odd_documents(spark).limit(0)).count() == 0
    long = "1" * 300_000 + " " + "a" * 300_000 + "@" + "1." * 100_000
    assert isinstance(find(long), list)
