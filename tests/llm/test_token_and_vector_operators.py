"""Language costs, vector codes, token links and online packing against plain versions of each."""

import hashlib
import json
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sparkfin.llm.byte_tokens import byte_letters, read_definition
from sparkfin.llm.language import ORDER, ContextTree, Costs, grams
from sparkfin.llm.online_packing import OpenSequences, byte_pieces, pack_online
from sparkfin.llm.token_alignment import align_tokens
from sparkfin.llm.vector_codes import compress_vectors

ODD_TEXTS = [None, "", " ", "a", "two  spaces \n\n and\ttabs ", "\n", "ends with blanks   ", "天地玄黄 宇宙", "don't <|endoftext|> <s> </s> é́ ▁x",
             "x" * 3000, "word " * 3000, "  　 wide", "same text", "same text", "<0x0A> \x00 \x1f 12,345.67"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up texts; two rows repeat an id, and extra columns have the names of outputs."""
    rows = [(k, t, "x", 5) for k, t in enumerate(ODD_TEXTS)] + [(3, "a", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, n_links int").repartition(3)


def plain_bits(text: bytes, counts: Counter) -> float:
    """Code length by prediction with partial matching, byte by byte, from counts of byte strings up to ORDER."""
    total, text = 0.0, b" " * (ORDER - 1) + text
    for k in range(ORDER - 1, len(text)):
        for length in range(ORDER - 1, -1, -1):
            context = text[k - length:k]
            after = {s[-1]: n for s, n in counts.items() if len(s) == length + 1 and s[:-1] == context}
            if not after:
                continue
            mass = sum(after.values()) + len(after)
            if text[k] in after:
                total -= math.log2(after[text[k]] / mass)
                break
            total -= math.log2(len(after) / mass)
        else:
            total += 8
    return total


def test_code_lengths_hold_when_strings_share_a_slot():
    """Made-up words; a table of eight entries makes strings push each other out within and between calls."""
    learnt, asked = b"abra cadabra abba bard", [b"abra bad", b"cab zebra", b"abra bad"]
    longest = Counter(bytes((b" " * ORDER + learnt)[k:k + ORDER]) for k in range(1, len(learnt) + 1))
    counts = Counter()
    for string, n in longest.items():
        for length in range(1, ORDER + 1):
            counts[string[-length:]] += n
    packed = np.array([int.from_bytes(s, "big") for s in longest], np.uint64)
    costs = Costs([ContextTree.grown(packed, np.array(list(longest.values())))], entries=8)
    for text in asked:
        data = np.frombuffer(text, np.uint8)
        assert costs.of(grams(data, np.array([0, len(data)]))).sum() == pytest.approx(plain_bits(text, counts), abs=1e-4)


def test_vector_codes_match_plain_rounds(spark):
    x = np.random.default_rng(4).normal(size=(400, 24))
    x[200:230] = x[3]
    odd = [(900, None, 1), (901, [1.0] * 23 + [None], 1), (902, [float("nan")] * 24, 1), (903, [float("inf")] * 24, None), (904, [1.0], 2), (905, [], 2)]
    rows = [(k, v.tolist(), None if k % 7 == 0 else k % 3) for k, v in enumerate(x)] + odd
    codes, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5))
    whole, entries = np.floor(x * 4096).astype(np.int64).reshape(400, 8, 3), None
    entries = whole[:16].copy()
    for step in range(7):
        distance = ((whole[:, None] - entries) ** 2).sum(3)
        nearest = distance.argmin(1)
        for part in range(8):
            for entry in range(16):
                mine = whole[nearest[:, part] == entry, part]
                if step < 6 and len(mine):
                    entries[entry, part] = mine.sum(0) // len(mine)
    assert books.listed() == entries.transpose(1, 0, 2).ravel().tolist()
    got = {r.id: (r.code, r.error) for r in codes.collect()}
    assert got == {k: ("".join(f"{e:02x}" for e in nearest[k]), int(distance[k].min(0).sum())) for k in range(400)}


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.listed() == []
    codes, _ = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1e30, 2.0], 0)], schema))
    assert sorted((r.code[:2], r.error) for r in codes.collect()) == [("00", 0), ("00", 0), ("00", 0)]


def plain_links(texts):
    """Every text's figures from whole-text tokens and nested loops."""
    byte_level = Tokenizer.from_str(read_definition("byte_bpe_50k.json").decode())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=read_definition("piece_bpe_32k.model"))
    letters, docs, counts, best = byte_letters(), [], Counter(), Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in byte_level.id_to_token(k)) for k in a]
        bytes_b = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            docs.append((0, 0, []))
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in side]) for side in (bytes_a, bytes_b))
        common, groups, start_a, start_b = np.intersect1d(ends_a, ends_b), [], 0, 0
        for end in common:
            stop_a, stop_b = np.searchsorted(ends_a, end, "right"), np.searchsorted(ends_b, end, "right")
            groups.append((a[start_a:stop_a], b[start_b:stop_b]))
            start_a, start_b = stop_a, stop_b
        counts.update({(x, y) for ga, gb in groups for x in ga for y in gb})
        docs.append((len(a), len(b), groups))
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for n_a, n_b, groups in docs:
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        written = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_token_links_match_nested_loops(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    figures, _ = align_tokens(odd_documents, read_definition("byte_bpe_50k.json"), read_definition("piece_bpe_32k.model"))
    got = sorted(tuple(r) for r in figures.collect())
    assert got == sorted((r.doc_id, *f) for r, f in zip(rows, plain_links([r.text for r in rows])))
    assert align_tokens(odd_documents.limit(0), read_definition("byte_bpe_50k.json"), read_definition("piece_bpe_32k.model"))[0].count() == 0


def test_online_packing_keeps_every_id_once(odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert json.loads(tokenizer.to_str())["added_tokens"]
    pieces = byte_pieces(odd_documents, read_definition("byte_bpe_50k.json"), length=64)
    rows = pack_online(pieces, capacity=64, limit=3).collect()
    for doc, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc})
        assert [p for p, *_ in mine] == list(range(len(mine))) and sum(n for _, _, n, _ in mine) == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for _, a, n, crc in mine) and all(n == 64 for _, _, n, _ in mine[1:])
    assert sum(r.doc_id == 3 for r in rows) == 2
    for sequence in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 64
    assert pack_online(byte_pieces(odd_documents.limit(0), read_definition("byte_bpe_50k.json"))).count() == 0


def test_the_fullest_open_sequence_closes_first():
    opened = OpenSequences(10, 2)
    assert [opened.add({"length": n}) for n in (6, 7, 3)] == [None, None, [{"length": 7}, {"length": 3}]]
    assert opened.add({"length": 8}) is None and opened.add({"length": 5}) == [{"length": 8}]
    assert [sum(p["length"] for p in held) for held in opened.rest()] == [6, 5]
