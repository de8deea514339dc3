"""Test fixed secret formats against reference regexes and the lexer against examples. All credentials are fake."""

import hashlib
import random
import re
import time

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    write_document_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm.queries import secret_report, _read_documents
from thawline.llm.secret_scan import (
    FORMAT_KINDS,
    KINDS,
    find_secrets,
    find_secret_spans,
)

REFERENCE_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_FORMATS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_FORMATS)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def find_secret_literals(text):
    return [
        text[start:end]
        for start, end, kind, _ in find_secret_spans(text, 0.5)
        if kind == "literal"
    ]


def test_fixed_formats_match_reference_regexes(table):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "AKIA",
        "ABCDEF7",
    ]
    fragments += ["0123abcd", "x+/_.-", 'secret = "', "short"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3_000)
    ]
    texts += [
        None,
        "",
        f"{generate_text(0, 100_000)} token=0123456789abcdef",
        "AKIA" + "7" * 14,
        "AKIA" + "X" * 13,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "f" * 16)]
    secrets_df = find_secrets(with_conflicting_columns(table(DOCS_SCHEMA, rows)))
    assert "Exchange" not in get_physical_plan(secrets_df)
    assert_rows_equal(
        _read_documents(secrets_df, FORMAT_KINDS, KINDS).drop("spans"),
        [reference_report(*row) for row in rows],
    )


def test_report_flags_literals_that_propagate_to_password_variable(spark, tmp_path):
    rng, texts, expected = random.Random(0), [], []
    for _ in range(300):
        text, variables, passwords = "", {}, ""
        for line in range(rng.randint(1, 8)):
            name = rng.choice(["a", "b", "c", "db_pwd"])
            operands = [
                rng.choice([*variables, f'"Zq8!mv2#L{line}{n}"'])
                for n in range(rng.randint(1, 3))
            ]
            text += f"{name} = {' + '.join(operands)}\n"
            variables[name] = "".join(
                variables.get(operand, operand) for operand in operands
            )
            passwords += variables[name] if name == "db_pwd" else ""
        secret_matches = (
            match for match in re.finditer("Zq8!mv2#L..", text) if match[0] in passwords
        )
        texts.append(text)
        expected.append(
            ",".join(
                f"literal:{match.start()}:{match.end()}" for match in secret_matches
            )
        )
    report_df = secret_report(
        spark, write_document_rows(tmp_path, list(enumerate(texts)))
    )
    assert collect_sorted_rows(report_df, "doc_id", "spans") == list(
        enumerate(expected)
    )


def test_literal_spans_are_reported_with_fixed_format_spans(table):
    secrets_df = find_secrets(
        table(DOCS_SCHEMA, [(1, '😀 a = "Zq8!mv2#Lp"\npwd = a # 0123456789abcdef')])
    )
    assert collect_sorted_rows(
        _read_documents(secrets_df, FORMAT_KINDS, KINDS), "spans"
    ) == [("literal:7:17,hex:29:45",)]
    assert collect_sorted_rows(find_secrets(table(DOCS_SCHEMA, []))) == []


@pytest.mark.parametrize(
    "text",
    [
        'db_password = "Zq8!mv2#Lp"',
        "const clientSecret: string = 'Zq8!mv2#Lp';",
        "signingKey := `Zq8!mv2#Lp`",
        '{"user": "ada", "auth": {"privateKey": "Zq8!mv2#Lp"}}',
        "database:\n  pwd: Zq8!mv2#Lp\n",
        "export SMTP_PASS=Zq8!mv2#Lp",
        "mysql --password=Zq8!mv2#Lp --host=db1.example.org",
        "$config['passphrase'] => 'Zq8!mv2#Lp',",
        "<password>Zq8!mv2#Lp</password>",
        '#define WIFI_PASSWORD "Zq8!mv2#Lp"',
        "ENV API_KEY Zq8!mv2#Lp",
        'PRIVATE_KEY = b"""Zq8!mv2#Lp"""',
        'x = "Zq8!mv2#Lp"\ny2 = x\nconnect(user="ada", password=y2)',
        "BASE=Zq8!mv2#Lp\nTOKEN=${BASE}",
        '$a = "Zq8!mv2#Lp"; $secret = $a;',
        'k = "Zq8!mv2#Lp"; token = f"{k}"',
        "env:\n  - name: DB_PASSWORD\n    value: Zq8!mv2#Lp\n",
        '<add key="SmtpPassword" value="Zq8!mv2#Lp" />',
        "<name>store.s3.secret.key</name>\n<value>Zq8!mv2#Lp</value>",
        '[{"Name": "API_TOKEN", "Value": "Zq8!mv2#Lp"}, {"Name": "REGION", "Value": "North-West#12"}]',
        "define('DB_PASSWORD', 'Zq8!mv2#Lp');",
        'found = os.getenv("CLIENT_SECRET", "Zq8!mv2#Lp")',
        'String a1 = "Zq8!mv2#Lp"; source.setPassword(a1);',
        'login.set_password("Zq8!mv2#Lp")',
        "database_url = postgres://ada:Zq8!mv2#Lp@db.example.org:5432/shop",
        'p = "Zq8!mv2#Lp"; url = f"redis://:{p}@cache.example.org"',
        "run --login ${DB_PASSWORD:-Zq8!mv2#Lp}",
    ],
)
def test_detects_literal_assigned_to_sensitive_name(text):
    assert find_secret_literals(text) == ["Zq8!mv2#Lp"]


def test_detects_all_concatenated_literals():
    assert find_secret_literals(
        'a = "Zq8!"\nb = a + "mv2"\nsecret = b + \n  "#Lp" "7w"'
    ) == ["Zq8!", "mv2", "#Lp", "7w"]


def test_detects_all_lines_of_yaml_block_scalar():
    text = "tls:\r\n  private_key: |-\r\n    Zq8mv2Lp\r\n    7wKd+4==\r\n  host: Db1!.example.org"
    assert find_secret_literals(text) == ["Zq8mv2Lp", "7wKd+4=="]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Zq8!mv2#Lp"',
        'x = "Zq8!mv2#Lp"\nx = read_vault()\npassword = x',
        'password_file = "/etc/App2/secrets.txt"',
        'public_key = "Zq8!mv2#Lp"',
        'tokenizer = "Byte-BPE-50k!"',
        'password = os.environ["DB_PASSWORD_2"]',
        'password = "<Your-Password-1>"',
        "password: ${DB_PASSWORD_2}",
        'if password == "": fail("Missing 2 Fields!")',
        'secret = "The cake takes 3 eggs."',
        "The secret: patience. Her password: forgotten.",
        'sort_key = "Created_At2!"',
        "name: DB_PASSWORD\nkind: text\nvalue: Zq8!mv2#Lp",
        'print("token", nextToken2); user.setPassword(sha256Digest)',
        "https://example.org:8443/Users2/ada@example.org",
        "secret: |\n  The cake takes 3 eggs.\n",
    ],
)
def test_ignores_non_secret_assignments_and_prose(text):
    assert find_secret_literals(text) == []


@pytest.mark.parametrize(
    "piece",
    [
        *[
            "a",
            "a:",
            "a-",
            '="',
            'a="""',
            " ",
            "a = a + a\npwd = a\n",
            "a=b+",
            'a="x"+',
            'a=\\"',
        ],
        *[
            " a: |\n",
            "://a:",
            "setA(",
            "set_",
            '("a",',
            '("a","b"+',
            '("a",","+',
            "name=value=",
        ],
    ],
)
def test_scans_adversarial_input_within_time_limit(piece):
    start_time = time.thread_time()
    find_secret_spans('a = "Zq8!mv2#Lp"\n' + piece * 20_000, 0.5)
    assert time.thread_time() - start_time < 5
