"""Pseudonymization is format-preserving, consistent for equal values and reversible.

All keys and PII values in this module are synthetic test data.
"""

import re
from datetime import datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditlake.llm import plans, pseudonyms
from auditlake.llm.feistel import permute
from auditlake.llm.personal_formats import FORMATS
from auditlake.session import overridden
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_tuples
from tests.support import records

KEY = b"a key made up for the tests"

PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3400 000000 00009": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (136) 555-0142": "phone",
    "202.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "Ann.Lee+7@mail3.example.org": "email",
    "zoë@example.com": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
}


def rewrite(text, key=KEY, inverse=False):
    return pseudonyms.replace_values(
        text, FORMATS, partial(permute, key, inverse=inverse)
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_invertible_permutation(size):
    mapped = [permute(KEY, "tweak", value, size) for value in range(size)]
    assert sorted(mapped) == list(range(size))
    assert [
        permute(KEY, "tweak", value, size, inverse=True) for value in mapped
    ] == sorted(mapped)


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
@pytest.mark.parametrize("frame", ["{}", "é 🔒 see {}. Or 7", "line 1\n({})!!\n"])
def test_pseudonym_is_valid_and_preserves_format(value, kind, frame):
    text = frame.format(value)
    pseudonymized, spans = rewrite(text)
    assert spans == [(kind, text.index(value), len(value))]
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert rewrite(pseudonymized, inverse=True) == (text, spans)
    assert rewrite(text, b"another made-up key")[0] != pseudonymized


def test_pseudonyms_pass_luhn_and_mod97_checks():
    digits = [int(digit) for digit in rewrite("4111111111111111")[0]]
    assert (
        sum(digits[1::2] + [sum(divmod(2 * digit, 10)) for digit in digits[::2]]) % 10
        == 0
    )
    iban = rewrite("DE89370400440532013000")[0]
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats():
    def pseudonymize_digits(text):
        return re.sub(r"\D", "", rewrite(text)[0])

    assert pseudonymize_digits("4111 1111 1111 1111") == pseudonymize_digits(
        "4111111111111111"
    )
    assert (
        pseudonymize_digits("+1 (202) 555-0142")
        == pseudonymize_digits("+12025550142")
        == "1" + pseudonymize_digits("202-555-0142")
    )
    assert rewrite("ANN@Example.org")[0].lower() == rewrite("ann@example.org")[0]
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT00:00",
    ]
    dates = {
        datetime.strptime(rewrite(f"{datetime(1984, 2, 29):{f}}")[0], f)
        for f in date_formats
    }
    assert len(dates) == 1


@pytest.mark.parametrize(
    "text",
    """4111111111111112 x4111111111111111 0.4111111111111111 DE89370400440532013001 666-45-6789
    1.2.3.456 1.2.3.4.5 01.2.3.4 1983-02-29 1492-10-12 2.0. 1,250,000 @handle a@b +7""".split(),
)
def test_invalid_values_are_unchanged(text):
    assert rewrite(text) == (text, [])


def test_invalid_match_does_not_hide_overlapping_valid_match():
    pseudonymized, spans = rewrite("2024 4111 1111 1111 1111 from 192.0.2.17\nline 2")
    assert spans == [("card", 5, 19), ("ipv4", 30, 10)] and pseudonymized.endswith(
        "\nline 2"
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(list(PII_SAMPLES)) | st.ip_addresses(v=4).map(str) | st.emails()
    )
)
def test_pseudonymization_round_trips(values):
    text = ", ".join(values)
    assert rewrite(rewrite(text)[0], inverse=True)[0] == text


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(spark):
    filler = "1 a.b 12-" * 50_000
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, (60, f"{filler} 192.0.2.17")])
    pseudonymized = pseudonyms.pseudonymize(docs, KEY)
    assert pseudonymized.columns == docs.columns
    assert collect_tuples(pseudonymized.exceptAll(docs), "text") == [
        (f"{filler} {rewrite('192.0.2.17')[0]}",)
    ]
    assert collect_tuples(
        pseudonyms.pseudonymize(docs, KEY, ["date"])
    ) == collect_tuples(docs)
    assert pseudonyms.pseudonymize(make_corpus(spark, []), KEY).collect() == []


def test_rejects_short_key():
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonyms.with_pseudonyms(None, b"short")


def test_plan_replaces_pii_and_is_reversible_with_key(spark, sample_dir):
    with overridden(spark, {plans.KEY_SETTING: KEY.decode()}):
        pseudonymized = plans.pseudonymized_documents(spark, sample_dir)
    docs = plans.read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text AS before"
    )
    restored = pseudonyms.with_pseudonyms(F.col("text"), KEY, restore=True)["text"]
    rows = records(pseudonymized.withColumn("restored", restored).join(docs, "doc_id"))
    assert sum(row["n_replaced"] for row in rows) > 20
    for row in rows:
        assert row["restored"] == row["before"]
        assert (row["text"] == row["before"]) == (row["n_replaced"] == 0)
        pii_values = re.findall(
            r"\w+@\S+|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+", row["before"]
        )
        assert not any(value in row["text"] for value in pii_values)
