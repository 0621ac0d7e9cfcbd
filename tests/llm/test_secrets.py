import random

from loanstrata.llm import queries, secrets
from loanstrata.llm.secrets import (
    COMPLEMENTARY_ROLES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from loanstrata.sources.storage import materialize
from tests.llm import plain

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "MADEUP12" * 2
KEY = "madeUp/Key" * 4
HEX = "0123456789abcdef" * 2
BASE_CASES = [
    f'😀 é TOKEN = "{HEX}" and {ACCESS}{ACCESS}, {ACCESS[:-1]} {HEX[:24]} {HEX[:23]}',
    "token:token:abcdefgh password=12345 api_key'  :  'abcdef apikey=secret=abcdef ſecret=abcdef passwd:\nabcdef",
    f"AKIA{'1' * 30} {HEX}secret={HEX}",
    f"{HEX} " * 5000,
]
LINKED_SECRET_CASES = {
    f"{ACCESS} goes with {KEY}": ["access", "random_key"],
    f"only {KEY} here": [],
    "user=alice\npwd=letmein": ["account", "weak_secret"],
    "user=alice\n\npwd=letmein": [],
    "user=alice\r\n[other]\r\npwd=letmein": [],
    "user=alice host=db.example.com": [],
    f"user=alice{' ' * 300}pwd=letmein": ["account", "weak_secret"],
    f"user=alice{' ' * 301}pwd=letmein": [],
    "see postgres://db.example.com/shop": [],
    "see postgres://bob:letmein@db.example.com/shop": ["service_url", "url_password"],
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----": [
        "private_key"
    ],
}


def test_base_rules_match_brute_force_without_python_udfs(spark, tmp_path, monkeypatch):
    def assert_no_udf_and_materialize(df, label):
        assert not plain.uses_python_udf(df)
        return materialize(df, label)

    monkeypatch.setattr(secrets, "materialize", assert_no_udf_and_materialize)
    rows = [
        *enumerate(
            [
                *plain.load_sample_texts().values(),
                *BASE_CASES,
                *LINKED_SECRET_CASES,
                *plain.EDGE_CASE_TEXTS,
            ]
        )
    ]
    rows += [(None, BASE_CASES[0]), (None, BASE_CASES[0]), (0, BASE_CASES[1])]
    plain.documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path))
    expected = [(doc_id, *plain.reference_secret_scan(text)) for doc_id, text in rows]
    assert sorted((row[:5] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert not plain.uses_python_udf(result_df)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    result_df = scan_secrets(
        plain.documents(spark, enumerate(LINKED_SECRET_CASES))
    ).orderBy("doc_id")
    assert [
        [finding.kind for finding in row.findings] for row in result_df.collect()
    ] == list(LINKED_SECRET_CASES.values())


def test_bucketed_linking_matches_pairwise_comparison(spark):
    rng, max_distance = random.Random(3), 7
    rules = [SecretRule(role, role, f"{role[0]}+") for role in COMPLEMENTARY_ROLES]
    texts = [
        "".join(rng.choice("ise    ") * rng.randint(1, 9) for _ in range(40))
        for _ in range(30)
    ]
    for row in scan_secrets(
        plain.documents(spark, enumerate(texts)), rules, max_distance
    ).collect():
        for finding in row.findings:
            nearby_roles = [
                other.role
                for other in row.findings
                if max(other.start - finding.end, finding.start - other.end)
                <= max_distance
            ]
            assert finding.is_linked == any(
                role in COMPLEMENTARY_ROLES[finding.role] for role in nearby_roles
            )


def test_redaction_masks_only_secret_values(spark):
    expected_by_text = {
        f'é😀 token = "{HEX}" ü {ACCESS}': 'é😀 token = "#" ü #',
        f"{HEX} user=alice pwd=lëtmein.": "# user=# pwd=#",
        **{text: text for text in [*plain.EDGE_CASE_TEXTS, "user=alice"]},
    }
    docs_df = plain.with_clashing_columns(
        plain.documents(spark, [*enumerate(expected_by_text)] * 2)
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts[::2] == texts[1::2] == list(expected_by_text.values())
