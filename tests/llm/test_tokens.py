"""Token ids, token files and packed sequences against plain encodings."""

from __future__ import annotations

import io
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from fieldbook.llm import packing, token_files
from fieldbook.llm.tokenization import encode_column, load_tokenizer, tokenizer_file

# Made-up texts with unusual spacing, scripts and control strings.
ODD_TEXTS = ["", None, " ", "a", "a b  c\n\nd   e", "x  y", "   b", "tabs\tand\r\nlines ", "é à ü  é",
             "it's <|endoftext|> here", "日本語 の テキスト 。 ok", "á ́b   c", "12 345 !? ## ((x))", "ΣΑΣ ΣΑΣ",
             "word " * 3000, "\n\n\n a", "emoji 🙂🙂 🙂 end",
             "End.\nNext, don't! a\n b\nc\n\nd (x)\n", "x's 'll. it''s e.g. www.a-b.com/c?d=e&f <|startoftext|>", "é.\né, a\té.\n\u00a0b.\u0301 a.\u0301 9.5,\n3"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_plain_encoding(name):
    path = tokenizer_file(name)
    ids, bounds = encode_column(pa.array(ODD_TEXTS), path)
    for k, text in enumerate(ODD_TEXTS):
        plain = load_tokenizer(path).encode(text or "", add_special_tokens=False).ids
        assert ids[bounds[k]:bounds[k + 1]].tolist() == plain, text


def _frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, start string, length string")


def _rows():
    return [(None if k == 3 else k % 15, t, None, "x", "y") for k, t in enumerate(ODD_TEXTS)]


def test_files_hold_documents_in_order(spark, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(_frame(spark, _rows()).repartition(3), f"file://{scratch}/a", path, 2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    expected = sorted(_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    at = 0
    for row, (doc_id, text, *_) in zip(rows, expected, strict=True):
        ids = [*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_reader_takes_single_documents_and_finds_damage(spark):
    class Kept(io.BytesIO):
        def close(self):
            """Keep the bytes readable."""

    stream = Kept()
    writer = token_files.TokenFileWriter(stream)
    for k in range(5):
        writer.add(k, np.arange(k * 10, dtype=np.uint32))
    writer.close()
    raw = stream.getvalue()
    [(doc_id, before, ids)] = token_files.read_file(pa.BufferReader(raw), {3})
    assert (doc_id, before, np.frombuffer(ids, "<u4").tolist()) == (3, 30, list(range(30)))
    # The whole file is valid zstandard: its frames in turn, then frames that readers skip.
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read()
    assert whole == b"".join(np.arange(k * 10, dtype="<u4").tobytes() for k in range(5))
    # A deliberately damaged checksum.
    broken = bytearray(raw)
    broken[-token_files._FOOTER.size - 1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        list(token_files.read_file(pa.BufferReader(bytes(broken))))


def test_no_documents_give_no_files(spark, scratch):
    files = token_files.write_token_files(_frame(spark, []), f"file://{scratch}/b", tokenizer_file("word_bpe_49k.json"), 2)
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    walk = cells[np.argsort(keys)]
    assert all(abs(a - b).sum() == 1 for a, b in pairwise(walk))


def test_packed_pieces_rebuild_every_document(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = {k: t for k, t in enumerate(ODD_TEXTS * 2)}
    rows = [(k, t, None, "x", "y") for k, t in texts.items()]
    pieces = packing.pack_documents(_frame(spark, rows), path, 1, length=64).collect()
    for k, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = [*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert all(a.start + a.length == b.start for a, b in pairwise(own))
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in by_sequence.values())
    assert packing.pack_documents(_frame(spark, []), path, 1).count() == 0


def test_packing_digest(spark):
    row = packing.pack_table(_frame(spark, [(7, "hello", None, "", "")])).collect()
    ids = [*load_tokenizer(tokenizer_file("byte_bpe_50k.json")).encode("hello", add_special_tokens=False).ids, 1]
    whole = np.array(ids, "<u4").tobytes()
    assert sum(r.length for r in row) == len(ids)
    assert row[0].ids_crc32 == zlib.crc32(whole[:4 * row[0].length])
