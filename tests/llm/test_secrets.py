"""Tests for secret scanning and redaction. All passwords, keys and tokens are synthetic."""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from needmap.llm import jobs, randomness, secrets
from needmap.session import create_local_df
from tests.llm.support import documents, preserves_other_columns, prose
from tests.support import assert_same_rows, get_executed_plan, read_input_rows, records

SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_matches(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_randomness_tests(candidate):
    """Return the combined p-value and log-likelihood ratio in bits, or None if the candidate is not tested."""
    alphabet = next(
        (
            charset
            for charset in randomness.ENCODINGS.values()
            if set(candidate) <= set(charset)
        ),
        "",
    )
    n, k = len(candidate), len(alphabet)
    if not re.search(randomness.NON_WORD_PATTERN, candidate) or n < 16 or k**n < 2**64:
        return None

    def normal_sf(z):
        tail_prob = min(
            math.exp(-z * z / 2)
            / math.sqrt(math.tau)
            / (0.661 * abs(z) + 0.339 * math.sqrt(z * z + 5.51)),
            0.5,
        )
        return tail_prob if z >= 0 else 1 - tail_prob

    lag_products = [
        a * b
        for a, b in pairwise(
            alphabet.index(symbol) - (k - 1) / 2 for symbol in candidate
        )
    ]
    chi_squared = sum(
        (candidate.count(symbol) - n / k) ** 2 / (n / k) for symbol in alphabet
    )
    variance = 2 / (9 * (k - 1))
    runs_stat = sum(np.sign(lag_products))
    serial_stat = sum(lag_products) / np.var(range(k))
    p_values = [
        normal_sf(
            ((chi_squared / (k - 1)) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
        )
    ]
    p_values += [
        2 * normal_sf(abs(statistic) / math.sqrt(n - 1))
        for statistic in (runs_stat, serial_stat)
    ]

    def get_weight(symbol):
        return (
            randomness.LETTER_WEIGHTS[ord(symbol.lower()) - ord("a")]
            if symbol.isalpha()
            else 1
        )

    class_by_symbol = {
        symbol: class_id
        for class_id, symbols in enumerate(randomness.SYMBOL_CLASSES)
        for symbol in symbols
    }
    bits = 0
    for previous, symbol in pairwise(
        "/" + (candidate.lower() if candidate.upper() == candidate else candidate)
    ):
        emission_prob = get_weight(symbol) / sum(
            map(get_weight, randomness.SYMBOL_CLASSES[class_by_symbol[symbol]])
        )
        bits -= math.log2(
            k
            * emission_prob
            * randomness.TRANSITION_WEIGHTS[class_by_symbol[previous]][
                class_by_symbol[symbol]
            ]
            / 100
        )
    return min(3 * p / rank for rank, p in enumerate(sorted(p_values), 1)), bits


def rejected(p_values):
    """Return the hypotheses rejected by the Benjamini-Hochberg procedure at a 5% false discovery rate."""
    ranked = sorted(p_values.values())
    threshold = max(
        (p for rank, p in enumerate(ranked, 1) if p <= 0.05 * rank / len(ranked)),
        default=-1,
    )
    return {name for name, p in p_values.items() if p <= threshold}


def reference_find_secrets(texts):
    candidates, results_by_length_bucket, random_strings = (
        [[] for _ in texts],
        defaultdict(dict),
        set(),
    )
    for text_candidates, text in zip(candidates, texts):
        for token in re.finditer(
            r"(?a)[\w+/-]{16,4096}([\w+/-]{1,15}(?![\w+/-]))?", text or ""
        ):
            segmentations = []
            for pattern in (".+", *secrets.SPLIT_PATTERNS):
                bits_by_part = {
                    part: result[1]
                    for part in re.finditer(pattern, token[0])
                    if (result := reference_randomness_tests(part[0]))
                }
                covered_chars = sum(
                    len(part[0]) for part, bits in bits_by_part.items() if bits > 6
                )
                segmentations.append(
                    (
                        covered_chars,
                        sum(max(bits, 0) for bits in bits_by_part.values()),
                        [p[0] for p in bits_by_part],
                        bits_by_part,
                    )
                )
            unsplit = segmentations[0]
            best_split = max(
                segmentations[1:], key=lambda segmentation: segmentation[:3]
            )
            for part in (
                unsplit[3]
                if unsplit[3] and best_split[1] - unsplit[1] <= 6
                else best_split[3]
            ):
                text_candidates.append(
                    (part[0], token.start() + part.start(), token.start() + part.end())
                )
                results_by_length_bucket[len(part[0]).bit_length()][part[0]] = (
                    reference_randomness_tests(part[0])
                )
    for results in results_by_length_bucket.values():
        evidence_bits = {
            part: min(max(math.floor(bits - 2), 0), 64)
            for part, (_, bits) in results.items()
        }
        binned_p_values = {
            part: 2 ** (math.ceil(8 * math.log2(p + 1e-99)) / 8)
            for part, (p, _) in results.items()
        }
        non_random = rejected(
            {part: p for part, p in binned_p_values.items() if evidence_bits[part]}
        )
        random_strings |= rejected(
            {
                part: 1 if part in non_random else 2.0**-bits
                for part, bits in evidence_bits.items()
            }
        )
    random_spans = [
        [("random", *span) for part, *span in text_candidates if part in random_strings]
        for text_candidates in candidates
    ]
    return [
        sorted(find_pattern_matches(text) + spans, key=lambda span: span[1])
        for text, spans in zip(texts, random_spans)
    ]


def make_random_key(seed, n_bytes=30):
    return base64.b64encode(random.Random(seed).randbytes(n_bytes)).decode()


def test_known_pattern_spans_match_reference_regexes(spark):
    fragments = [
        "Password",
        "api_key",
        "toKen",
        "token",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "x.y-z9",
        "AKIA",
        "ABCD2345" * 2,
    ]
    fragments += ["0123456789ab", "cdef" * 3, "😀é", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(1200)]
    texts += [
        None,
        "",
        prose(0, 30_000) + " secret=hunter22",
        "token=abcdef " * 3000,
        texts[5],
    ]
    scanned_df = secrets.with_secrets(
        documents(spark, [(None, text) for text in texts])
    )
    actual = records(scanned_df)
    assert len(actual) == len(texts) and preserves_other_columns(actual)
    for row in actual:
        assert [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "random"
        ] == find_pattern_matches(row["text"])
    assert {kind for text in texts for kind, _, _ in find_pattern_matches(text)} == set(
        SECRET_PATTERNS
    )
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(scanned_df.limit(1))
    )


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    cases = {
        "token=abcdef": "assign:0:12",
        "password   =   abcde": "",
        "😀 \"API_Key\" : 'x.y-z9'": "assign:3:21",
        "secret=" + "a" * 24: "assign:0:31,hex:7:31",
        "\x00\r\npasswd:AKIA" + "A" * 16: "assign:3:30,access:10:30",
        "token=token=abcdef": "assign:0:18",
        None: "",
    }
    create_local_df(spark, enumerate(cases), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            *map(spans.count, SECRET_PATTERNS),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in enumerate(cases.values())
    ]
    assert_same_rows(
        jobs.secret_findings(spark, str(tmp_path)).drop("n_random"), expected
    )


def test_flags_random_keys_but_not_structured_strings(spark):
    keys = [
        make_random_key(seed, n_bytes)
        for seed in range(100)
        for n_bytes in (18, 30, 90)
    ]
    structured = [
        f"{prefix}{n}"
        for n in range(50)
        for prefix in ("the-annual-report-of-the-year-", "/usr/share/lib/python")
    ]
    rows = enumerate(
        f"{prose(1, 9)} {token} end"
        for token in keys + structured + structured[:1] * 200
    )
    actual = records(secrets.with_secrets(documents(spark, rows)))
    flagged = {
        row["text"][span["start"] : span["end"]]
        for row in actual
        for span in row["secrets"]
    }
    assert len(flagged & set(keys)) >= 0.95 * len(keys) and flagged <= set(keys)


IDENTIFIERS = """
    ConvertFromInt32 ReadUInt16BigEndian Base64EncodedString sha256WithRSAEncryption X509CertificateHolder
    Float32ArrayBuffer Utf8JsonWriterOptions GetWindowLongPtr64 Pkcs12KeyStoreSpi glUniformMatrix4fv
    TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256 x86_64-unknown-linux-gnu Ipv6AddressFamily Log4jConfigListener
    OAuth2AuthorizedClient Conv2DTransposeLayer BatchNormalization3d utf8mb4_unicode_520_ci Win32_OperatingSystem
    CreateToolhelp32Snapshot AmazonS3ClientBuilder Ec2InstanceProfile Http2ConnectionHandler ISO8601DateFormatter
    PBKDF2WithHmacSHA256 secp256k1PublicKey Ed25519PrivateKey libboost_python310 GL_COMPRESSED_RGBA8_ETC2_EAC
    D3D11CreateDeviceAndSwapChain vkCmdDrawIndexed2KHR Murmur3HashFunction Mp4ExtractorFactory test_case_number_1024
    manylinux2014_x86_64 Int64ToDoubleConverter Rfc2898DeriveBytes ResNet50Pretrained __builtin_popcount64
    _mm256_loadu_si256 Route53HostedZone SQLITE3OPENREADWRITE i18nMessageBundle Bzip2CompressorStream
""".split()


def test_scan_matches_reference_and_flags_embedded_keys_but_not_identifiers(spark):
    rng, texts, key_positions = random.Random(1), [], []
    templates = [
        "s3://my-bucket/%s",
        "https://example.org/api_v2/%s/download?x=1",
        "é sk-live-%s",
        "/srv/files/%s.bin",
    ]
    for i in range(400):
        alphabet = randomness.ENCODINGS[
            ["base64", "base64url", "base62", "base36", "upper hex"][i % 5]
        ]
        texts.append(templates[i % 4] % "".join(rng.choices(alphabet, k=40)))
        key_positions.append(
            set(range(key_start := templates[i % 4].index("%"), key_start + 40))
        )
    patterned_strings = [
        randomness.ENCODINGS["base62"],
        "A1B2C3D4E5F6G7H8" * 3,
        "xX0" * 12,
        "zQzQzQzQ7zQzQzQzQ7",
    ]
    texts += [
        *IDENTIFIERS,
        *patterned_strings,
        f"blob {make_random_key(0, 6150)} {make_random_key(1)}",
    ]

    rows = records(secrets.with_secrets(documents(spark, enumerate(texts))))
    actual = [[tuple(span.values()) for span in row["secrets"]] for row in rows]
    assert actual == reference_find_secrets(texts)
    flagged_positions = [
        {pos for _, start, end in spans for pos in range(start, end)}
        for spans in actual
    ]
    assert sum(
        detected >= expected
        for detected, expected in zip(flagged_positions, key_positions)
    ) >= 0.95 * len(key_positions)
    flagged = {text for text, spans in zip(texts, actual) if spans}
    assert len(flagged & set(IDENTIFIERS)) <= 0.05 * len(
        IDENTIFIERS
    ) and not flagged & set(patterned_strings)
    assert len(flagged_positions[-1]) == 8240


def test_redacts_long_text_with_many_secrets(spark):
    line_template = f"{prose(0, 30)} token=%s 😀\n"
    (row,) = records(
        secrets.redact_secrets(
            documents(spark, [(1, line_template % "abcdef" * 12_000)])
        )
    )
    assert (
        len(row["text"]) > 2e6
        and row["text"].splitlines(True) == [line_template % "<SECRET>"] * 12_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    cases = {
        None: None,
        "": "",
        prose(0, 40): prose(0, 40),
        f'😀 token = "{key}" é': '😀 token = "<SECRET>" é',
        f"{key} and {make_random_key(1)}": "<SECRET> and <SECRET>",
        f"a passwd:x.{key}.y b": "a passwd:<SECRET> b",
    }
    actual = records(secrets.redact_secrets(documents(spark, enumerate(cases))))
    assert [row["text"] for row in actual] == list(
        cases.values()
    ) and preserves_other_columns(actual)
    assert records(secrets.redact_secrets(documents(spark, []))) == []


def test_findings_job_reports_counts_pattern_checksum_and_all_spans(spark, data_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    docs = read_input_rows(data_dir, "documents")
    expected = []
    for row, spans in zip(docs, reference_find_secrets([row["text"] for row in docs])):
        counts = Counter(kind for kind, _, _ in spans)
        checksum = hashlib.sha256(
            format_spans(find_pattern_matches(row["text"])).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(counts[kind] for kind in SECRET_PATTERNS),
                checksum,
                format_spans(spans),
                counts["random"],
            )
        )
    assert_same_rows(jobs.secret_findings(spark, data_dir), expected)
