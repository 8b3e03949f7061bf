import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.bpe import bpe_decode, bpe_encode
from tidewater.llm.packing import assign, pack, with_checksums


def invented_texts():
    """Made-up texts of all scripts and shapes, some with the tokenizers' own special strings."""
    random.seed(3)
    anywhere = lambda: chr(random.choice([random.randrange(32, 0x2FF), random.randrange(0x300, 0xD7FF), random.randrange(0xE000, 0x10FFFF)]))
    return [
        None,
        "",
        "  \n ",
        "a" * 5000,
        "Don't say <|endoftext|> or <|startoftext|>!",
        "x<|endoftext|>",
        "É É J̌ ΣΑΣ İ \x1c\x85   日本語 😀👩‍👩‍👧",
        *("".join(anywhere() for _ in range(300)) for _ in range(60)),
        *("".join(random.choices("abcdeinorst ,.'\n0", k=1500)) for _ in range(60)),
        "the same line\n" * 3000,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", b"") for i, t in enumerate(invented_texts())], "doc_id long, text string, id string, ids binary")


def test_bpe_equals_the_tokenizers_library_and_decodes(docs, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.id: r for r in bpe_decode(bpe_encode(docs, path), path).collect()}
    assert len(got) == docs.count()
    for i, text in enumerate(invented_texts()):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert got[i].text == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("window", [1 << 21, 5000])
def test_packing_places_every_token_once(docs, tokenizers_folder, window):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack(docs, path, window_tokens=window).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, text in enumerate(invented_texts()):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(documents[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0] + [len(r.ids) // 4 for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(want)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_checksums_are_of_the_ids(docs, tokenizers_folder):
    pieces = pack(docs, os.path.join(tokenizers_folder, "word_bpe_49k.json"))
    want = {(r.id, r.start): (len(r.ids) // 4, zlib.crc32(r.ids)) for r in pieces.collect()}
    assert {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in with_checksums(pieces).collect()} == want


def test_assignment_balances_cost():
    random.seed(2)
    lengths = np.array([random.choice([30, 100, 400, 1500]) for _ in range(400)])
    count = int(lengths.sum()) // 2048
    cost = np.zeros(count)
    for _, _, length, sequence in assign(lengths, count, 2048, 1.0, 1 / 2048):
        cost[sequence] += length + length**2 / 2048
    in_order = np.add.reduceat(lengths + lengths**2 / 2048, np.searchsorted(np.cumsum(lengths), 2048 * np.arange(count)))
    assert cost.std() < in_order.std() / 2


def test_no_documents(spark, tokenizers_folder):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty, os.path.join(tokenizers_folder, "word_bpe_49k.json")).collect() == []
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    assert bpe_decode(bpe_encode(empty, path), path).collect() == []
