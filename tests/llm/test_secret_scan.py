"""All credentials in these tests are synthetic."""

import random
import re
import string
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product

from orderlake.llm import queries, secret_scan
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import assert_same_rows, get_executed_plan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def make_random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


def base_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(15)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " = '",
        '":"',
        " ",
        "\n",
        "é\U0001f33f",
        "AKIA",
        "B7" * 6,
    ]
    parts += ["0af" * 6, "abc", "secret="]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        None,
        "",
        "é token=abcdefgh1 " * 5000,
    ]
    rows = sorted(
        queries.secret_spans(
            spark, write_corpus(tmp_path, make_document_rows(texts))
        ).collect()
    )
    for row, spans in zip(rows, map(base_spans, texts), strict=True):
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == spans
    assert all(sum(row[column] for row in rows) > 10 for column in (1, 2, 3))


def test_prefilters_do_not_drop_matches(spark):
    names = ["password", "PASSWD", "Secret", "toKEN", "apikey", "API_KEY"]
    assignments = [
        "".join(parts) for parts in product(names, ("", "'", '"'), ("", "  "), ":=")
    ]
    values = [prefix + make_random_string(8) for prefix in assignments] + [
        make_random_string(40, string.ascii_letters + "+/"),
        make_random_string(90),
    ]
    values += [
        prefix + string.ascii_uppercase[:20]
        for prefix in "ghp_ glpat- xoxb- rk_live_ sk- AIza".split()
    ]
    docs = documents(
        spark,
        make_document_rows(
            [
                context + value
                for value in values
                for context in ("", "é", "a\n", "see:")
            ]
        ),
    )
    actual = secret_scan.scan_secrets(docs).collect()
    detectors_without_prefilter = [
        replace(detector, screen=None) for detector in secret_scan.DETECTORS
    ]
    assert sorted(actual) == sorted(
        secret_scan.scan_secrets(docs, detectors=detectors_without_prefilter).collect()
    )
    kind_counts = Counter(secret.kind for row in actual for secret in row.secrets)
    assert kind_counts == {
        "assign": 4 * len(assignments),
        "prefixed": 4 * 6,
        "opaque": 4 * 2,
    }


def test_counts_match_reference_sql(spark, sample_shop):
    expected = run_sql(sample_shop, queries.SECRET_COUNTS_SQL)
    assert_same_rows(
        queries.secret_spans(spark, sample_shop).select(*expected.column_names),
        expected,
    )


def test_example_verdict_depends_on_owner_count_not_repository_count(
    spark, large_data_plans
):
    example_token, team_token, rare_token = (
        f"ghp_{make_random_string(length)}" for length in (36, 37, 38)
    )
    rows = [
        (
            n,
            f"see {example_token} or password={make_random_string(12)}",
            "en",
            f"owner{n % 12}",
            None,
        )
        for n in range(24)
    ]
    rows += [(100 + n, f"use {team_token}", "en", "one team", None) for n in range(30)]
    rows += [(200, f"{rare_token} and password=changeme", "en", None, None)] * 25
    secrets_df = secret_scan.scan_secrets(documents(spark, rows)).selectExpr(
        "inline(secrets)"
    )
    expected = [("assign", 24, 12, "example", 24), ("prefixed", 30, 1, "live", 30)]
    expected += [("prefixed", 1, 1, "live", 25), ("assign", 1, 1, "weak", 25)]
    assert_same_rows(
        secrets_df.groupBy("kind", "repositories", "owners", "verdict").count(),
        expected,
    )

    redacted_df = secret_scan.redact_secrets(documents(spark, rows))
    assert "Python" not in get_executed_plan(redacted_df)
    expected = [
        (rows[0][1], 24),
        ("use [REDACTED]", 30),
        ("[REDACTED] and password=[REDACTED]", 25),
    ]
    assert_same_rows(redacted_df.groupBy("text").count(), expected)


def test_redacts_all_secret_kinds_and_merges_overlapping_spans(spark):
    padding = "ü\U0001f33f " * 2000
    pem_header = "-----BEGIN RSA PRIVATE KEY-----\n"
    cases = {
        f'token = "{make_random_string(40, "0123456789abcdef")}" ends': 'token = "#" ends',
        f"{padding}AKIA{make_random_string(16).upper()}{padding}secret:{make_random_string(9)}": f"{padding}#{padding}secret:#",
        f"ftp://bob:{make_random_string(14)}@host.test/": "ftp://bob:#@host.test/",
        f"Bearer eyJ{make_random_string(20)}.{make_random_string(21)}.{make_random_string(22)}": "Bearer #",
        f"{pem_header}{make_random_string(64)}\n{make_random_string(63)}\n-----END": f"{pem_header}#-----END",
    }
    clean_texts = [
        "the password is long",
        "https://host.test/a/very/long/path/to/an/article/about/nothing/2024",
    ]
    redacted_df = secret_scan.redact_secrets(
        documents(spark, make_document_rows([*cases, *clean_texts])), mask="#"
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *cases.values(),
        *clean_texts,
    ]


def test_handles_edge_case_rows(spark):
    secret_rows = [
        (doc_id, f"passwd={make_random_string(10)}", None, None, None)
        for doc_id in (None, 7, 7)
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + secret_rows)
    )
    counts_df = secret_scan.scan_secrets(docs).selectExpr("doc_id", "size(secrets)")
    assert_same_rows(
        counts_df,
        [(row[0], 0) for row in make_edge_case_rows()]
        + [(row[0], 1) for row in secret_rows],
    )
    redacted_df = secret_scan.redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [row[:2] for row in make_edge_case_rows()] + [
        (row[0], "passwd=[REDACTED]") for row in secret_rows
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_handles_empty_input(no_docs):
    assert secret_scan.scan_secrets(no_docs).isEmpty()
