"""Folder reader cases: line endings, names, bad bytes, byte-order marks, gzip, hidden files."""

from __future__ import annotations

import gzip

from lexicount.operators.tokenize import tokens
from lexicount.sources.corpus import read_folder, read_text_lines


def build(root):
    root.mkdir()
    (root / "eol.txt").write_bytes(b"a\rb\r\nc\nd")
    (root / "my doc+1#%,é.txt").write_bytes(b"x")
    (root / "bad.txt").write_bytes(b"ab\xe9cd ef\xe9 gh \xff z")
    (root / "bom.txt").write_bytes(b"\xef\xbb\xbf hi\n\xef\xbb\xbfsecond\n")
    (root / "z.txt.gz").write_bytes(gzip.compress(b"zip"))
    (root / "_h.txt").write_bytes(b"hidden")
    (root / "_a=b.txt").write_bytes(b"hidden too")
    (root / ".h.txt").write_bytes(b"hidden")
    (root / "empty.txt").write_bytes(b"")
    (root / "sub").mkdir()
    (root / "sub" / "n.txt").write_bytes(b"nested")
    (root / "_skip").mkdir()
    (root / "_skip" / "m.txt").write_bytes(b"skipped")
    return str(root)


def test_read_corpus(spark, tmp_path):
    folder = build(tmp_path / "in")
    rows = sorted((r["doc"], r["text"]) for r in read_folder(spark, folder).collect())
    assert rows == sorted(
        [
            ("eol.txt", "a"),
            ("eol.txt", "b"),
            ("eol.txt", "c"),
            ("eol.txt", "d"),
            ("my doc+1#%,é.txt", "x"),
            ("bad.txt", "ab�cd ef� gh � z"),
            ("bom.txt", " hi"),
            ("bom.txt", "﻿second"),
            ("z.txt.gz", "zip"),
        ]
    )


def test_read_corpus_recursive(spark, tmp_path):
    folder = build(tmp_path / "in")
    docs = {r["doc"] for r in read_folder(spark, folder, recursive=True).collect()}
    assert "n.txt" in docs and "m.txt" not in docs and "_a=b.txt" not in docs


def test_bad_bytes_tokens(spark, tmp_path):
    folder = build(tmp_path / "in")
    corpus = read_folder(spark, folder).where("doc = 'bad.txt'")
    assert [r["word"] for r in tokens(corpus, "index").collect()] == ["abcd", "ef", "gh", "", "z"]


def test_read_text_lines_is_multiset(spark, tmp_path):
    root = tmp_path / "dup"
    root.mkdir()
    (root / "one.txt").write_bytes(b"same\nsame\n")
    (root / "two.txt").write_bytes(b"same")
    assert sorted(r["text"] for r in read_text_lines(spark, str(root)).collect()) == ["same", "same", "same"]
