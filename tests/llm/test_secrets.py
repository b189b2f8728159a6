"""Test secret scanning against reference regexes, and compression novelty on keys and identifiers. All keys are fake."""

import base64
import hashlib
import random
import re
import string

import pytest
import zstandard

from chartloom.llm import queries
from chartloom.llm.secrets import (
    SecretScanner,
    find_frequent_identifiers,
    build_identifier_dictionary,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    generate_prose,
    collect_sorted_tuples,
)
from tests.support import read_table_rows

SCANNER = SecretScanner(build_identifier_dictionary([]))


def reference_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(
        spans, key=lambda span: (span[1], ["assign", "access", "hex"].index(span[0]))
    )


def make_fake_key(seed: int, length: int = 32) -> str:
    return "k7" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length - 2)
    )


def find_secret_strings(text: str, scanner: SecretScanner = SCANNER) -> list[str]:
    return [text[start:end] for _, start, end in scanner.spans(text.encode())]


def test_matches_reference_on_sample_table(spark, tables):
    expected = []
    for row in read_table_rows(tables, "documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_sorted_tuples(queries.secret_spans(spark, tables)) == sort_null_safe(
        expected
    )


@pytest.mark.parametrize(
    "form",
    ["Authorization: Bearer {}", "the private key is {} now", "é😀 signingKey('{}')"],
)
@pytest.mark.parametrize("n_words", [0, 200])
def test_detects_random_strings_after_sensitive_keyword(form, n_words):
    for seed in range(40):
        key = make_fake_key(seed, 16 + 3 * seed)
        assert find_secret_strings(
            f"{generate_prose(seed, n_words)}\n{form.format(key)}\n{generate_prose(seed + 99, n_words)}"
        ) == [key]


@pytest.mark.parametrize(
    "text",
    [
        "auth.use(defaultAuthenticationProviderFactory)",
        "key <- os.environ.SERVICE_ACCOUNT_SHA256_SIGNATURE",
        "def zorblatQuuxFrobnicate(): pass\nzorblatQuuxFrob = 1\nsort(key, zorblatQuuxFrobnicator)",
        "the key to counterrevolutionaries",
        f"the picture is called {make_fake_key(1)}",
        f"the key is lost\n{make_fake_key(1)}",
        "auth x1x1x1x1x1x1x1x1x1x1x1x1x1x1",
    ],
)
def test_ignores_identifiers_words_and_out_of_context_strings(text):
    assert find_secret_strings(text) == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n"])
@pytest.mark.parametrize("n_bytes", [915, 916, 950])
def test_detects_every_line_of_pem_block(line_end, n_bytes):
    lines = re.findall(
        ".{1,64}", base64.b64encode(random.Random(0).randbytes(n_bytes)).decode()
    )
    pem_block = line_end.join(
        ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
    )
    detected = find_secret_strings(
        f"{generate_prose(1)}\n{pem_block}\n{generate_prose(2)}"
    )
    assert len(detected) == 20 and all(
        span.endswith(line.rstrip("=")) for span, line in zip(detected, lines)
    )


@pytest.mark.parametrize(
    "form",
    ["Authorization: Bearer {}", "client_secret:\n  {}", 'passphrase = (\r\n\t"{}")'],
)
@pytest.mark.parametrize(
    "letters",
    [string.ascii_lowercase, string.ascii_letters, string.ascii_lowercase + "234567"],
)
def test_detects_most_secrets_across_alphabets_and_line_breaks(form, letters):
    keys = [
        "".join(random.Random(seed).choices(letters, k=20 + seed % 30))
        for seed in range(100)
    ]
    detected = [
        find_secret_strings(
            f"{generate_prose(seed, seed)}\n{form.format(key)}\n{generate_prose(-seed)}"
        )
        for seed, key in enumerate(keys)
    ]
    assert (
        all(spans in ([], [key]) for spans, key in zip(detected, keys))
        and sum(map(len, detected)) >= 90
    )


def test_novelty_is_increase_in_compressed_context_size():
    zstd_dict = zstandard.ZstdCompressionDict(
        SCANNER.dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    rng = random.Random(0)
    compress = zstandard.ZstdCompressor(level=19, dict_data=zstd_dict).compress
    fragments = [
        "Manager",
        "Session",
        "Provider",
        "aA1aA1aA1",
        *(make_fake_key(n, 9) for n in range(40)),
    ]
    outcomes = set()
    for seed in range(200):
        value = "x9" + "".join(rng.choices(fragments, [10] * 4 + [1] * 40, k=3))
        prefix = f"{generate_prose(seed, 20)} bearer "
        suffix = f" {generate_prose(-seed, 20)}"
        context = f"{' ' * 64}{suffix}\n{prefix}".encode()
        is_novel = len(compress(context + value.encode())) - len(
            compress(context)
        ) >= 0.7 * len(value)
        assert find_secret_strings(prefix + value + suffix) == [value] * is_novel
        outcomes.add(is_novel)
    assert outcomes == {True, False}


def test_reports_each_key_occurrence_exactly_once():
    key = make_fake_key(2)
    assert find_secret_strings(f"bearer {key}\nbearer {key}") == [key, key]
    assert find_secret_strings(f"token = {key}") == [f"token = {key}"]


def test_assignment_span_includes_name_but_min_length_applies_to_value():
    text = f"é Password: 'abcdef' secret=abcde api_key={'0a' * 12}"
    assert SCANNER.spans(text.encode()) == [
        ("assign", 2, 19),
        ("assign", 34, 66),
        ("hex", 42, 66),
    ]


def test_corpus_identifiers_suppress_false_positives(spark):
    text = f"auth(quibbleWombatSprocketFjord) auth({make_fake_key(3)})"
    df = documents(
        spark, [(1, text), (2, "a quibble, a Wombat, a Sprocket and a Fjord")]
    )
    assert find_frequent_identifiers(df) == ["Fjord", "Sprocket", "Wombat", "quibble"]
    assert len(find_secret_strings(text)) == 2
    assert collect_sorted_tuples(scan_secrets(df)) == [
        (1, [("novel", len(text) - 33, len(text) - 1)]),
        (2, []),
    ]


def test_handles_edge_case_rows(spark):
    edge_case_text = f"😀 TOKEN='{'ab12' * 6}' token=abc ſecret=abcdefg passwd: token=abcdef AKIA{'A' * 15} xAKIA{'B' * 16}"
    rows = [
        *EDGE_CASE_ROWS,
        (None, edge_case_text),
        (None, edge_case_text),
        (4, f"{EDGE_CASE_ROWS[-1][1]} apikey:AKIA{'C' * 16}"),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert scan_secrets(documents(spark, [])).count() == 0
