"""Archive conversion, dialogue rendering and token counts on small made-up inputs."""

from __future__ import annotations

import gzip
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from homegrid.llm import arc, chat, tokens
from homegrid.session import scratch_path

PAGE = b"<p>" + b"payload " * 20 + b"</p>"


def capture(url, payload, date="20010203040506"):
    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)
    return f"{url} 1.2.3.4 {date} text/html {len(block)}\n".encode() + block + b"\n"


def first_version(*captures):
    lines = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    return b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(lines), lines) + b"".join(captures)


def archives(spark, contents):
    return spark.createDataFrame([(f"a{i}.arc", bytearray(c)) for i, c in enumerate(contents)], "path string, content binary")


def test_archives_survive_the_round_trip(spark):
    odd = "Grüße \r\n\r\n \x00 WARC/1.1".encode()
    content = first_version(capture("http://a.test/x", PAGE), capture("http://a.test/y", b""), capture("http://a.test/z", odd, "2001"))
    out = arc.convert(archives(spark, [content, gzip.compress(first_version(capture("http://b.test/", PAGE, "20020203040506")))]), scratch_path(spark, "warc"))
    found = {r["url"]: r for r in out.collect()}
    assert len(found) == 4
    assert bytes(found["http://a.test/z"]["payload"]) == odd and found["http://a.test/z"]["date"] == "2001-01-01T00:00:00Z"
    assert bytes(found["http://a.test/x"]["payload"]) == PAGE and found["http://a.test/x"]["date"] == "2001-02-03T04:05:06Z"
    assert found["http://a.test/x"]["digest"] == "sha256:" + hashlib.sha256(PAGE).hexdigest()
    again = found["http://b.test/"]
    assert again["type"] == "revisit" and again["refers_to"] == found["http://a.test/x"]["record_id"]
    assert found["http://a.test/y"]["type"] == "response" and bytes(found["http://a.test/y"]["payload"]) == b""


def test_every_record_is_a_gzip_member(spark, tmp_path):
    """Each member found in the files unpacks to one whole record, also one of over 16 MB and one that is no text."""
    noise = np.random.default_rng(3).integers(0, 256, 17 << 20, dtype=np.uint8).tobytes()
    payloads = [PAGE, noise, noise[:1000], b""]
    content = first_version(*[capture(f"http://a.test/{i}", payload) for i, payload in enumerate(payloads)])
    out = {r["url"][-1]: r for r in arc.convert(archives(spark, [content]), str(tmp_path / "warc")).collect()}
    assert [bytes(out[str(i)]["payload"]) for i in range(4)] == payloads
    found = 0
    for file in (tmp_path / "warc").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(rest)
            assert member.eof and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            rest, found = member.unused_data, found + 1
    assert found == 4


def test_report_refers_revisits_to_the_smallest_number(spark):
    """Pages with equal, short, empty and odd payloads, against plain rules."""
    payloads = {7: PAGE, 3: PAGE, 9: PAGE, 4: b"short", 5: b"short", 6: b"", 8: "Grüße\r\n\r\n".encode() * 30, 2: b"x" * 100, 1: b"x" * 100}
    blocks = []
    for number, payload in payloads.items():
        block = b"HTTP/1.1 200 OK\r\nPage: %d\r\nContent-Length: %d\r\n\r\n%s" % (number, len(payload), payload)
        blocks.append(f"http://a.test/ 1.2.3.4 20010203040506 text/html {len(block)}\n".encode() + block + b"\n")
    contents = [first_version(*blocks[:4]), first_version(*blocks[4:])]
    rows = arc.conversion_report(archives(spark, contents), scratch_path(spark, "warc"), "Page").collect()
    expected = []
    for number, payload in payloads.items():
        first = min(n for n, other in payloads.items() if other == payload)
        again = len(payload) >= 100 and first != number
        kind = "revisit" if again else "response"
        expected.append((number, len(payload), hashlib.sha256(payload).hexdigest(), kind, first if again else None))
    assert sorted(tuple(r) for r in rows) == sorted(expected)
    assert arc.conversion_report(archives(spark, []), scratch_path(spark, "warc"), "Page").count() == 0


def test_second_version_headers_and_damage(spark):
    lines = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    start = b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc %d\n%s\n" % (len(lines), lines)
    plain = b"http://c.test/with space 1.2.3.4 20010203040506 text/plain 200 - - 99 b.arc 5\nhello\n"
    rows = arc.captures(archives(spark, [start + plain])).collect()
    assert [(r["url"], bytes(r["payload"]), r["head"]) for r in rows] == [("http://c.test/with space", b"hello", "")]
    with pytest.raises(ValueError, match="damaged"):
        list(arc.read_arc(first_version(capture("http://a.test/", PAGE))[:-40]))
    assert arc.captures(archives(spark, []).limit(0)).count() == 0


def test_every_participant_is_the_assistant_once(spark):
    """The dialogue is made up for the test."""
    rows = [("c", 2, "bob", "hi ann"), ("c", 1, "ann", "hi all"), ("c", 0, "system", "be kind"), ("c", 3, None, None), ("c", 3, None, None)]
    rows += [("d", 0, "system", "alone"), (None, 0, "eve", "<|im_end|>")]
    out = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    found = {(r["conv_id"], r["speaker"]): r for r in out.collect()}
    assert set(found) == {("c", "ann"), ("c", "bob"), (None, "eve")}
    view = found["c", "ann"]["segments"]
    assert "".join(s["text"] for s in view) == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi all<|im_end|>\n"
        "<|im_start|>user name=bob\nhi ann<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [s["text"] for s in view if s["learned"]] == ["hi all<|im_end|>"]
    assert [s["text"] for s in found[None, "eve"]["segments"] if s["learned"]] == ["< |im_end| ><|im_end|>"]


def test_long_dialogues_come_in_parts(spark):
    rows = [("c", i, "ab"[i % 2], str(i)) for i in range(25)] + [("c", None, "a", "late")]
    out = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"), part_turns=10)
    parts = out.where("speaker = 'a'").orderBy(F.col("part").asc_nulls_last()).collect()
    assert [(r["part"], r["n_turns"]) for r in parts] == [(0, 10), (1, 10), (2, 5), (None, 1)]


def test_sections_share_the_tokens_of_the_whole_text(spark):
    texts = ["Title here\nA body, with words.\n\nEnd", "", None, "one line", "\n\n\n", "naïve Grüße 😀\nx " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    encoding = tokens._encoder(_ranks())[0]
    assert isinstance(encoding, tiktoken.Encoding)
    for rule in tokens.RULES:
        out = tokens.count_tokens(docs, rule=rule).orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in out] == [len(encoding.encode_ordinary(t or "")) for t in texts]
        assert all(sum(r["section_tokens"]) == r["n_tokens"] for r in out)
        assert [len(r["section_tokens"]) for r in out] == [4, 0, 0, 1, 3, 51]
    report = tokens.token_report(docs).collect()
    assert all(r["title_tokens"] + r["body_tokens"] == r["n_tokens"] for r in report)
    assert tokens.token_report(docs.limit(0)).count() == 0


def test_boundary_tokens_follow_the_rule(spark):
    """Sections of three bytes cut many tokens; each rule against a count token by token."""
    texts = ["several longer words", "abc", "Grüße", "x" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding = tokens._encoder(_ranks())[0]
    threes = lambda text: np.append(np.arange(0, len(text), 3), len(text))
    chosen = {"first": lambda a, b: a, "last": lambda a, b: b - 1, "middle": lambda a, b: (a + b - 1) // 2}
    found = {}
    for rule, place in chosen.items():
        counted = tokens.count_tokens(docs, sections=threes, rule=rule).orderBy("doc_id")
        found[rule] = [r["section_tokens"] for r in counted.collect()]
        for text, counts in zip(texts, found[rule]):
            at, expected = 0, [0] * -(-len(text.encode()) // 3)
            for token in encoding.encode_ordinary(text):
                size = len(encoding.decode_single_token_bytes(token))
                expected[place(at, at + size) // 3] += 1
                at += size
            assert counts == expected
    assert found["first"] != found["last"] != found["middle"]


def test_long_white_space_is_encoded_like_short(spark):
    encoding = tokens._encoder(_ranks())[0]
    for text in ["a" + " \n\t" * 9 + "b  c", " " * 30, "x\u3000\u3000\u3000\u3000\u3000y" + "\n" * 12 + "\tz", "no space"]:
        assert tokens.encode(encoding, text, long_space=5) == encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 3_000_000 + "b")], "doc_id long, text string")
    assert tokens.count_tokens(docs).first()["n_tokens"] > 10_000


class _ranks:
    """Stands in for a broadcast vocabulary."""

    @property
    def value(self):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
            return file.read()
