"""Test that PII surrogates preserve kind, format, gender, script, coreference and uniqueness.

All names, addresses, numbers and credentials in this module are synthetic.
"""

import hmac
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.llm.corpus import documents, prose
from tillflow.llm.entities import GIVEN_NAMES
from tillflow.llm.surrogate_values import hmac_sha256
from tillflow.llm.surrogates import replace_personal_data

LONG_TEXT = prose(random.Random(16), 30_000)
PII_FREE_TEXT = "Version 2.0 of 1.2.3.4.5, Anna and token: unknown, 12345 or 300.1.1.1."
IDENTIFIERS = {
    "email": "Jo.Ré7@mail.example.org",
    "phone": "+1 (415) 555-0134",
    "card": "4000 1234 5678 9010",
    "ip": "192.0.2.44",
    "national_id": "000-12-3456",
    "iban": "DE00 1234 5678 9012 3456 78",
    "access_key": "AKIA" + "MADE0UP" * 2 + "00",
}
TEXTS = [
    "é\U0001f600 " + ", ".join(IDENTIFIERS.values()) + '. token = "0a1b2c3d4e5f".',
    "jo.ré7@MAIL.example.org 415.555.0134 4000123456789010",
    "Dr. Anna Brook met John Brook. Brook told Anna, and Mrs. Quill.",
    "Ольга Иванова и Сергей Иванов.",
    " ".join(
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 5)
    ),
    f"{LONG_TEXT} 192.0.2.44",
    *(PII_FREE_TEXT, LONG_TEXT, "", None),
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    docs_df = documents(spark, *enumerate(TEXTS), (1, TEXTS[1]), (None, TEXTS[1]))
    result_df = replace_personal_data(docs_df, b"first key")
    rows_by_doc_id = defaultdict(list)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    for row in result_df.collect():
        rows_by_doc_id[row.doc_id].append(row)
    return rows_by_doc_id


def surrogates(row) -> dict[str, str]:
    return {entity.kind: entity.surrogate for entity in row.entities}


def shape(text: str) -> str:
    case_mask = "".join("A" if c.isupper() else "a" if c.islower() else c for c in text)
    return re.sub(r"\d", "9", case_mask)


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_surrogates_preserve_format_and_have_valid_check_digits(replaced):
    [row] = replaced[0]
    by_kind = surrogates(row)
    assert list(by_kind) == [*IDENTIFIERS, "secret"]
    assert shape(row.text) == shape(TEXTS[0])
    for entity in row.entities:
        assert row.text[entity.start : entity.end] == entity.surrogate
        assert entity.surrogate not in TEXTS[0]
    luhn_terms = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(extract_digits(by_kind["card"])[::-1])
    )
    assert sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    assert (
        int(
            extract_digits(by_kind["iban"])[2:]
            + "1314"
            + extract_digits(by_kind["iban"])[:2]
        )
        % 97
        == 1
    )
    assert max(map(int, by_kind["ip"].split("."))) < 256
    assert by_kind["email"].endswith(".org") and by_kind["access_key"].startswith(
        "AKIA"
    )
    assert re.fullmatch("[0-9a-f]+", by_kind["secret"])


def test_entity_variants_map_to_same_surrogate(replaced):
    first = surrogates(replaced[0][0])
    second = surrogates(replaced[1][0])
    assert first["email"].lower() == second["email"].lower()
    assert extract_digits(first["phone"]) == "1" + extract_digits(second["phone"])
    assert extract_digits(first["card"]) == second["card"]
    assert replaced[5][0].text == f"{LONG_TEXT} {first['ip']}"
    assert [shape(row.text) for row in replaced[1] + replaced[None]] == [
        shape(TEXTS[1])
    ] * 3


def test_names_preserve_gender_script_and_coreference(replaced):
    latin_pattern = r"Dr\. (\w+) (\w+) met (\w+) \2\. \2 told \1, and Mrs\. (\w+)\."
    female_name, surname, male_name, other_surname = re.fullmatch(
        latin_pattern, replaced[2][0].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert {female_name, surname, male_name, other_surname}.isdisjoint(
        {"Anna", "Brook", "John", "Quill"}
    )
    cyrillic_pattern = r"(\w+) ([А-Я][а-я]{3})ова и (\w+) \2ов\."
    female_name, surname, male_name = re.fullmatch(
        cyrillic_pattern, replaced[3][0].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert surname != "Иван"


def test_surrogates_do_not_collide_in_small_value_space(replaced):
    original_ips = TEXTS[4].split()
    surrogate_ips = replaced[4][0].text.split()
    assert len(set(original_ips) | set(surrogate_ips)) == 2 * len(original_ips)


def test_long_secrets_are_fully_replaced(spark):
    # These tokens are synthetic, not real credentials.
    secrets = ["0a1b" * 200, "0a1b" * 128 + "-" + "2c3d" * 50, "Made0up9" * 2500]
    docs_df = documents(spark, *enumerate(f"token={secret} ends" for secret in secrets))
    for row, secret in zip(
        sorted(replace_personal_data(docs_df, b"key").collect()), secrets
    ):
        [entity] = row.entities
        assert (entity.kind, len(entity.surrogate)) == ("secret", len(secret))
        assert row.text == f"token={entity.surrogate} ends"
        assert secret[:24] not in row.text and secret[-24:] not in row.text


def test_texts_without_pii_are_unchanged(replaced):
    for doc_id in range(6, len(TEXTS)):
        assert replaced[doc_id] == [(doc_id, TEXTS[doc_id], 0, [])]


@pytest.mark.parametrize("key", [b"first key", b"other key"])
def test_surrogates_are_deterministic_per_key(spark, replaced, key):
    [row] = replace_personal_data(documents(spark, (0, TEXTS[0])), key).collect()
    assert (row.text == replaced[0][0].text) == (key == b"first key")


@pytest.mark.parametrize("key", [b"short", b"long" * 30])
def test_hmac_sha256_matches_stdlib(spark, key):
    digest = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()[0]
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()
