import itertools
import re
from collections import Counter
from datetime import datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from kickstand.llm import queries
from kickstand.llm.feistel import permute
from kickstand.llm.pseudonyms import pseudonymize, depseudonymize
from kickstand.llm.settings import PSEUDONYM_SECRET_CONF, get_pseudonym_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    get_executed_plan,
    stored_rows,
)
from tests.plain import frame
from tests.settings import overridden

# The key and all PII below are synthetic test data.
KEY = "test key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "5555-5555-5555-4444": "card",
    "3782 822463 10005": "card",
    "6011111111111117": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "+1 (013) 555-0142": "phone",
    "(212) 555-0100": "phone",
    "+1 212.555.0100": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "2099-12-31": "date",
    "Jo.Doe+42@mail1.example.com": "email",
    "jo.doe+42@mail1.example.com": "email",
    "1984/02/29": "date",
}
PII_NEAR_MISSES = [
    "4111111111111112 9111111111111110 x4111111111111111 0.4111111111111111",
    "DE88370400440532013000 666-12-3456 000-12-3456 123-00-4567",
    "256.1.1.1 1.2.3.4.5 01.2.3.4 version 2.0.1 555-0100",
    "1983-02-29 31.04.2020 13/01/2020 1899-12-31 1582-10-10 0000-00-00 @handle user@localhost",
]
DATE_FORMATS = {
    "1984-02-29": "%Y-%m-%d",
    "29.02.1984": "%d.%m.%Y",
    "02/29/1984": "%m/%d/%Y",
}


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = collect_by_id(
        pseudonymize(
            make_numbered_documents(spark, [f"see {value}." for value in PII_SAMPLES]),
            KEY,
        )
    )
    assert [rows[n].replaced_kinds for n in range(len(PII_SAMPLES))] == [
        [kind] for kind in PII_SAMPLES.values()
    ]
    return {value: rows[n].text[4:-1] for n, value in enumerate(PII_SAMPLES)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def test_feistel_network_is_an_invertible_permutation(spark):
    plaintexts = [
        list(digits) for digits in itertools.product(range(3), range(10), range(7))
    ]
    rows = frame(spark, [(digits,) for digits in plaintexts], "plain array<bigint>")
    radices, key = F.lit([3, 10, 7]), F.lit(KEY)
    rows = rows.withColumn("hidden", permute(F.col("plain"), radices, key))
    rows = rows.withColumn(
        "other", permute(F.col("plain"), radices, F.lit("other key"))
    )
    rows = rows.withColumn(
        "back", permute(F.col("hidden"), radices, key, True)
    ).collect()
    assert sorted(row.hidden for row in rows) == plaintexts
    assert all(row.back == row.plain for row in rows)
    assert sum(row.hidden in (row.plain, row.other) for row in rows) < 10


def test_pseudonyms_change_values_and_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        if PII_SAMPLES[value] == "ip":
            assert str(IPv4Address(pseudonym)) == pseudonym
        else:
            assert shape(pseudonym) == shape(value)
        if PII_SAMPLES[value] == "card":
            luhn_terms = (
                int(digit) * (1 + n % 2)
                for n, digit in enumerate(extract_digits(pseudonym)[::-1])
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if PII_SAMPLES[value] == "iban":
            rotated_iban = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated_iban)) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 212.555.0100"]) == "1" + extract_digits(
        pseudonyms["(212) 555-0100"]
    )
    dates = {
        datetime.strptime(pseudonyms[text], fmt) for text, fmt in DATE_FORMATS.items()
    }
    assert len(dates) == 1
    assert (
        len(
            {
                pseudonym.lower()
                for value, pseudonym in pseudonyms.items()
                if "@" in value
            }
        )
        == 1
    )


def test_preserves_prefixes_of_smaller_card_networks(spark):
    def append_luhn_check_digit(digits):
        luhn_terms = (int(digit) * (2 - n % 2) for n, digit in enumerate(digits[::-1]))
        return f"{digits}{-sum(sum(divmod(term, 10)) for term in luhn_terms) % 10}"

    prefixes = ["30", "50", "58", "63", "67", "6011", "6071", "81", "8600", "9792"]
    cards = [append_luhn_check_digit(prefix.ljust(15, "7")) for prefix in prefixes]
    pseudonymized_text = (
        pseudonymize(make_numbered_documents(spark, [" ".join(cards)]), KEY)
        .first()
        .text
    )
    for prefix, card, pseudonym in zip(
        prefixes, cards, pseudonymized_text.split(), strict=True
    ):
        assert (
            pseudonym != card
            and pseudonym.startswith(prefix)
            and pseudonym == append_luhn_check_digit(pseudonym[:15])
        )
    assert (
        depseudonymize(make_numbered_documents(spark, [pseudonymized_text]), KEY)
        .first()
        .text.split()
        == cards
    )


def test_month_name_and_numeric_dates_get_consistent_pseudonyms(spark, pseudonyms):
    def make_text(date):
        formatted_dates = f"{date.day} {date:%B %Y} or {date:%B} {date.day}, {date:%Y} or {date:%Y/%m/%d}"
        return f"{formatted_dates}, not 30 February 1984, May 0, 1984, 1 May 1884 or May 1984"

    original = make_text(datetime(1984, 2, 29))
    (row,) = pseudonymize(make_numbered_documents(spark, [original]), KEY).collect()
    assert row.text == make_text(datetime.fromisoformat(pseudonyms["1984-02-29"]))
    assert (
        depseudonymize(make_numbered_documents(spark, [row.text]), KEY).first().text
        == original
    )


def test_adjacent_pii_at_end_of_long_text_round_trips(spark, pseudonyms):
    def make_text(values):
        return f"{'word 7 ' * 50_000}{' '.join(values)} at {values[13]}T10:00"

    original = make_text(list(PII_SAMPLES))
    (row,) = pseudonymize(make_numbered_documents(spark, [original]), KEY).collect()
    assert (row.text, row.n_replaced) == (
        make_text(list(pseudonyms.values())),
        len(PII_SAMPLES) + 1,
    )
    assert (
        depseudonymize(make_numbered_documents(spark, [row.text]), KEY).first().text
        == original
    )


def test_non_pii_text_and_other_columns_are_unchanged(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS + PII_NEAR_MISSES), (None, "a"), (None, "a")]
    result_df = pseudonymize(documents(spark, rows).withColumn("a.b", F.lit(1)), KEY)
    actual = result_df.select("doc_id", "text", "n_replaced", "ids", "`a.b`").collect()
    assert Counter(map(tuple, actual)) == Counter((*row, 0, "clash", 1) for row in rows)
    assert pseudonymize(make_numbered_documents(spark, []), KEY, ["ip"]).count() == 0


def test_replaces_only_selected_pii_kinds(spark, pseudonyms):
    (row,) = pseudonymize(
        make_numbered_documents(spark, ["192.0.2.17 1984-02-29"]), KEY, ["date"]
    ).collect()
    assert row.text == f"192.0.2.17 {pseudonyms['1984-02-29']}"
    with pytest.raises(ValueError):
        pseudonymize(make_numbered_documents(spark, []), "")
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_pseudonym_key(spark)


def test_query_replaces_emails_phones_and_ips_without_python_udfs(spark, small_data):
    with overridden(spark, {PSEUDONYM_SECRET_CONF: KEY}):
        result_df = queries.pseudonymized_documents(spark, small_data)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    rows = collect_by_id(result_df)
    pii_pattern = r"[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    assert sum(row.n_replaced for row in rows.values()) > 0
    for source in stored_rows(small_data):
        row = rows[source["doc_id"]]
        assert not any(
            value in row.text for value in re.findall(pii_pattern, source["text"])
        )
        assert (row.text == source["text"]) == (row.n_replaced == 0)
