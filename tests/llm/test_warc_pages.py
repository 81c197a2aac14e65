"""Coded, oddly declared and hostile pages, all made up for these tests."""

import gzip
import time
import zlib

import pytest

from circulo.llm import warc

PAGE = "<title>Café</title><p>Crème <b>brûlée</b> &amp; tea</p>"
TEXT = "Café\nCrème brûlée & tea"


def conversion(body: bytes, *headers: str) -> str:
    http = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    record = warc.serialize([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x>")], http)
    return warc.parse(warc.derive(record)[1][4])[1].decode()


def chunked(body: bytes, size: int = 7) -> bytes:
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def raw_deflate(body: bytes) -> bytes:
    return zlib.compress(body)[2:-4]


@pytest.mark.parametrize(
    ("coding", "pack"),
    [("gzip", gzip.compress), ("x-gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", raw_deflate), ("br", bytes)],
)
def test_coded_bodies_give_the_text_of_the_page(coding, pack):
    body = pack(PAGE.encode())
    assert conversion(body, f"Content-Encoding: {coding}") == TEXT
    assert conversion(chunked(body), f"content-encoding: {coding}", "Transfer-Encoding: chunked") == TEXT
    assert conversion(PAGE.encode(), f"Content-Encoding: {coding}", "Transfer-Encoding: chunked") == TEXT


def test_bodies_in_several_parts_broken_off_or_unreadable():
    words = " ".join(str(i * i) for i in range(50_000))
    assert conversion(gzip.compress(b"<p>a ") + gzip.compress(b"b</p>"), "Content-Encoding: gzip") == "a b"
    part = conversion(gzip.compress(words.encode())[:-50_000], "Content-Encoding: gzip")
    assert len(part) > 100_000 and words.startswith(part)
    assert conversion(b"\xff\xfe\x8b\x01", "Content-Encoding: br") == ""
    assert conversion(b"", "Content-Encoding: gzip", "Transfer-Encoding: chunked") == ""


def test_bodies_that_unpack_to_too_much_give_no_text(monkeypatch):
    monkeypatch.setattr(warc, "MOST_BYTES", 1000)
    assert conversion(gzip.compress(b"a" * 100_000), "Content-Encoding: gzip") == ""
    assert conversion(gzip.compress(b"a" * 900), "Content-Encoding: gzip") == "a" * 900


def test_charset_of_headers_then_of_the_page():
    meta = '<meta http-equiv="Content-Type" content="text/html; charset=iso-8859-1">'
    assert conversion((meta + PAGE).encode("latin-1")) == TEXT
    assert conversion((meta + PAGE).encode(), "Content-Type: text/html; charset=utf-8") == TEXT
    assert conversion(('<meta charset="no-such-set">' + PAGE).encode()) == TEXT


def test_hidden_parts_go_and_unclosed_ones_stay():
    page = "a<!-- x --><SCRIPT>if (a<b) {}</script >b<style>p{}</style><!-- c <i>d</i> 1 < 2"
    assert conversion(page.encode()) == "a b d 1 < 2"


@pytest.mark.parametrize("part", ["<!--", "<script>", "<title", "<title>", "<p", "<", "</script", "&#9", "<!--><style>"])
def test_time_grows_with_the_length_of_a_hostile_page(part):
    began = time.process_time()
    conversion((part * (2_000_000 // len(part))).encode())
    conversion(("&#" + "9" * 100_000).encode())
    assert time.process_time() - began < 5
