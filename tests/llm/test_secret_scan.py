"""Secret spans against plain searches of the whole text. All credentials here are made up for the tests."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from civicprep.llm import secret_scan

PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def in_base(value, alphabet, length):
    digits = ""
    while value or len(digits) < length:
        value, d = divmod(value, len(alphabet))
        digits = alphabet[d] + digits
    return digits


def signed_token(prefix, body):
    return prefix + body + in_base(zlib.crc32(body.encode()), secret_scan.BASE62, 6)


def searched(text):
    order = {kind: i for i, kind in enumerate(PLAIN)}
    found = [(m.start(), order[kind], kind, m.end()) for kind, (p, g, n) in PLAIN.items() for m in p.finditer(text or "") if len(m[g]) >= n]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_unsigned_spans_equal_a_search_of_the_whole_text(spark):
    r = random.Random(11)
    bits = ["password", "PassWd", "toKEN", "secretoken", "api_key", "APIKEY", "AKIA", "AKIAAKIA", "0123456789abcdef", "ABCDEF", "deadbeef", "é😀İK",
            " ", "  ", "=", ":", '"', "'", "x" * 6, "hunter2", "-_.", "\n", "ſecret"]
    texts = ["".join(r.choice(bits) for _ in range(r.randrange(30))) for _ in range(1500)]
    texts += [None, "", "a" * 24, "f" * 23, "A" + "b" * 24, "word " * 40_000 + "token = abcdef"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    got = {row.doc_id: [tuple(s) for s in row.spans] for row in secret_scan.find(df).collect()}
    assert got == {i: searched(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 300


def test_signed_tokens_need_their_checksum():
    token = signed_token("ghp_", "abcdefghijABCDEFGHIJ0123456789"[::-1])
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    key = in_base(int.from_bytes(raw + hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4], "big"), secret_scan.BASE58, 111)
    text = f"{token} {key}"
    assert secret_scan.scan(text) == [("signed", 0, 40), ("wallet", 41, 152)]
    for i in range(5, len(text)):
        if text[i] not in " " and i not in range(41, 45):
            changed = text[:i] + ("2" if text[i] != "2" else "3") + text[i + 1 :]
            assert len(secret_scan.scan(changed)) == 1


def test_redaction_removes_every_span(spark):
    texts = ["token=abcdef0123456789abcdef0123456789 é", "none", "", "AKIA" + "Z" * 16]
    df = secret_scan.find(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string"))
    assert [row[0] for row in df.select(secret_scan.redacted(F.col("doc_id"), F.col("spans"))).collect()] == ["[secret] é", "none", "", "[secret]"]


def test_no_documents_give_no_rows(spark):
    assert secret_scan.find(spark.createDataFrame([], "doc_id long, text string")).collect() == []
