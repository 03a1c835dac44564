"""Links between the tokens of two tokenizers, counted over a corpus.

Both tokenizers cut the same bytes. Wherever tokens of both end at one byte, a group of tokens closes;
the tokens of a group are linked with each other. A chunk of documents is worked through as Arrow
tables: token lists are flattened with their parents' indices, running sums of token lengths within
each document give the byte where a token ends, a hash join on (document, end) finds the bytes where
both end, and group-bys count the linked id pairs. Spark adds up the chunks' counts, and every chunk gets
those of its own pairs back, so the shuffle carries a pair once per chunk and not once per document.

Defined results: a text that is null, empty, or that the second tokenizer cannot give back byte for byte
has no tokens and no links. Repeated rows count as documents of their own. An empty table gives an
empty result; other columns of the documents are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfin.llm import text as tx
from sparkfin.llm.byte_tokens import byte_tokenizer
from sparkfin.llm.store import stored

_CHUNK = """chunk long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
    groups_sha256 array<string>, n_pairs array<int>, links binary, pairs array<struct<a: int, b: int, documents: int>>"""

#: A single space inside a text. Neither tokenizer merges across the place before it, so both can work word by word.
_GAP = re.compile(r" (?<=\S )(?=\S)")

_pieces: dict[int, tuple[sentencepiece.SentencePieceProcessor, list[bytes]]] = {}


def piece_tokenizer(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """This worker's piece tokenizer and the bytes of every id."""
    if hash(model) not in _pieces:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [loaded.id_to_piece(k) for k in range(loaded.get_piece_size())]
        spelled = [bytes([int(n[3:5], 16)]) if loaded.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
        if any("▁" in n.lstrip("▁") for n in names):
            raise ValueError("pieces that go on after a space cannot be encoded word by word")
        _pieces[hash(model)] = loaded, spelled
    return _pieces[hash(model)]


def word_lists(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of all texts, each without the space before it, and where each text's words start."""
    words = [_GAP.split(t) if t else [] for t in texts]
    return pa.array(chain.from_iterable(words), pa.string()).dictionary_encode(), np.append(0, np.cumsum([len(w) for w in words]))


def token_lists(words: pa.DictionaryArray, starts: np.ndarray, encode: Callable[[list[str]], list],
                spelled: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Every text's token ids, and whether they give it back byte for byte; each different word is encoded once."""
    found = words.dictionary.to_pylist()
    tokens = pa.array(encode(found), pa.list_(pa.int32()))
    joined = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, spelled.take(tokens.flatten())), b"")
    wrong = pc.not_equal(joined, pa.array([f" {w}".encode() for w in found], pa.binary())).to_numpy(zero_copy_only=False)
    whole = tx.row_sums(wrong[words.indices.to_numpy()], starts) == 0
    tokens = tokens.take(words.indices)
    return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(starts)), tokens.flatten()), whole


def token_table(ids: pa.ListArray, lengths: pa.Array, longest: int) -> pa.Table:
    """All tokens in order: their document, id and a key made of the document and the byte of it where they end.

    No document has more than ``longest`` bytes.
    """
    token, doc = pc.list_flatten(ids), pc.list_parent_indices(ids).cast(pa.int64())
    ends = pc.cumulative_sum(lengths.take(token))
    before = np.append(0, ends.to_numpy())[ids.offsets.to_numpy()[:-1]]  # the running sum where each document starts
    within = pc.subtract(ends, pa.array(before).take(doc))
    return pa.table({"end": pc.add(pc.multiply(doc, longest + 1), within), "doc": doc, "id": token, "at": pa.array(np.arange(len(token), dtype=np.int32))})


def common_ends(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that end at the same byte of the same document, in order."""
    both = a.select(["end", "at"]).join(b.select(["end", "at"]), "end", join_type="inner", right_suffix="_b", use_threads=False)
    return np.sort(both["at"].to_numpy()), np.sort(both["at_b"].to_numpy())


def linked_pairs(a: pa.Table, b: pa.Table, last_a: np.ndarray, last_b: np.ndarray, n_a: int, n_b: int) -> pa.Table:
    """key and links: how often each pair of ids is linked in a document, given the last token of every group.

    The key is (document * n_a + id of ``a``) * n_b + id of ``b``, for vocabularies of ``n_a`` and ``n_b`` ids.
    """
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    ids_a = (a["doc"].to_numpy() * n_a + a["id"].to_numpy()) * n_b
    ids_b = b["id"].to_numpy().astype(np.int64)
    # One token on a side: as many pairs as tokens on the other.
    single = (size_a == 1) | (size_b == 1)
    in_a, in_b = np.repeat(single, size_a), np.repeat(single, size_b)
    keys = [np.repeat(ids_a[in_a], np.repeat(np.where(size_a == 1, size_b, 1)[single], size_a[single]))
            + np.repeat(ids_b[in_b], np.repeat(np.where(size_b == 1, size_a, 1)[single], size_b[single]))]
    # Several on both: equal ids are counted before they are paired, so a long group of few ids stays small.
    sides = [pa.table({"group": np.repeat(np.arange(len(single)), size)[~inside], "id": ids[~inside]})
             .group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")])
             for size, inside, ids in ((size_a, in_a, ids_a), (size_b, in_b, ids_b))]
    many = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    keys.append(pc.add(many["id"], many["id_b"]).to_numpy())
    links = [np.ones(len(keys[0]), np.int64), pc.multiply(many["count_all"], many["count_all_b"]).to_numpy()]
    found = pa.table({"key": np.concatenate(keys), "links": np.concatenate(links)})
    return found.group_by("key", use_threads=False).aggregate([("links", "sum")]).rename_columns(["key", "links"])


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Each document's groups as text, ``a1,a2|b1;a3|b2,b3``, given the last token of every group on both sides.

    ``first`` is the number of each document's first group, closed by the number of all groups.
    """
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    ids, sign = np.empty(len(a) + len(b), np.int32), np.full(len(a) + len(b), ord(","), np.uint8)
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    ids[place_a], ids[place_b] = a, b
    sign[place_a[last_a - size_a + 1]], sign[place_b[last_b - size_b + 1]] = ord(";"), ord("|")
    # One line per token: the sign before it and its digits, right-aligned after zeros; then the zeros go.
    known = np.arange(ids.max(initial=0) + 1)
    powers = 10 ** np.arange(len(str(known[-1])) - 1, -1, -1)
    digits = np.where((known[:, None] >= powers) | (powers == 1), known[:, None] // powers % 10 + ord("0"), 0).astype(np.uint8)
    letters = np.empty((len(ids), 1 + len(powers)), np.uint8)
    letters[:, 0], letters[:, 1:] = sign, digits[ids]
    written = 1 + np.count_nonzero(digits, axis=1)
    ends = np.append(0, np.cumsum(written[ids]))[np.append(0, np.cumsum(size_a + size_b))[first]].tolist()
    line = letters[letters > 0].tobytes()
    return [line[x + 1:y] for x, y in zip(ends, ends[1:])]


def align_chunk(ids: pa.Array, texts: list[str], byte_level, piece_level) -> dict:
    """One chunk's row: per document its figures and links, and the number of documents of every linked pair."""
    pieces, piece_bytes = piece_level
    # Keep only texts that both sides give back byte for byte.
    whole, sides = np.ones(len(texts), bool), []
    words, starts = word_lists(texts)
    for spelled, encode in ((byte_level.spelled, lambda found: [byte_level.encode(" " + w) for w in found]),
                            (piece_bytes, lambda found: pieces.encode(found, num_threads=1))):
        spelled = pa.array(spelled, pa.binary())
        tokens, same = token_lists(words, starts, encode, spelled)
        whole &= same
        sides.append((tokens, pc.binary_length(spelled).cast(pa.int64())))
    if not whole.all():
        sides = [(pc.if_else(pa.array(whole), tokens, pa.array([[]] * len(texts), tokens.type)), lengths) for tokens, lengths in sides]

    longest, n_a, n_b = 1 + 4 * max(len(t or "") for t in texts), len(sides[0][1]), len(sides[1][1])  # a character has at most four bytes
    a, b = (token_table(tokens, lengths, longest) for tokens, lengths in sides)
    last_a, last_b = common_ends(a, b)
    first = np.searchsorted(a["doc"].to_numpy()[last_a], np.arange(len(texts) + 1))
    links = np.append(0, np.cumsum(np.diff(last_a, prepend=-1).astype(np.int64) * np.diff(last_b, prepend=-1)))
    groups = written_groups(a["id"].to_numpy(), b["id"].to_numpy(), last_a, last_b, first)

    found = linked_pairs(a, b, last_a, last_b, n_a, n_b)
    doc, pair = np.divmod(found["key"].to_numpy(), n_a * n_b)
    found = found.append_column("pair", pa.array(pair))
    pairs = found.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    place = pc.index_in(found["pair"], pairs["pair"]).to_numpy()
    order = np.argsort(doc << 32 | place)
    pair_a, pair_b = np.divmod(pairs["pair"].to_numpy(), n_b)
    return {"doc_ids": ids, "n_a": pc.list_value_length(sides[0][0]), "n_b": pc.list_value_length(sides[1][0]), "n_groups": np.diff(first),
            "n_links": np.diff(links[first]), "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            "n_pairs": np.bincount(doc, minlength=len(texts)), "links": packed_links(place[order], found["links"].to_numpy()[order]),
            "pairs": pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair_a, pair_b, pairs["count_all"].to_numpy())],
                                                ["a", "b", "documents"])}


def packed_links(pair: np.ndarray, links: np.ndarray) -> bytes:
    """Two rows of numbers, compressed: steps from pair to pair, and links. Equal bytes of all numbers stand together."""
    numbers = np.stack([np.diff(pair, prepend=0), links]).astype("<i8")
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(pair).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked_links(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 16 * n, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    steps, links = np.ascontiguousarray(planes.T).view("<i8").reshape(2, n)
    return np.cumsum(steps), links


def aligned_chunks(documents: DataFrame, byte_definition: bytes, piece_model: bytes) -> DataFrame:
    """One row per chunk of about three megabytes of text, or of one longer document."""
    shared = documents.sparkSession.sparkContext.broadcast((byte_definition, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch, _, _ in tx.pieces(batches):
            row = align_chunk(batch.column("doc_id"), batch.column("text").to_pylist(), byte_tokenizer(definition, specials=False),
                              piece_tokenizer(model))
            columns = [pa.array([number], pa.int64())]
            for name, value in row.items():
                if name == "links":
                    columns.append(pa.array([value], pa.binary()))
                    continue
                value = value if isinstance(value, pa.Array) else pa.array(value)
                kind = {"n_pairs": pa.int32(), "groups_sha256": pa.string(), "pairs": value.type}.get(name, pa.int64())
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value.cast(kind)))
            yield pa.RecordBatch.from_arrays(columns, ["chunk", *row])
            number += 1

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(align, _CHUNK)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked, and whether no pair of the same a has more."""
    counts = (chunks.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.documents").alias("documents")))
    most = counts.groupBy(F.col("a").alias("of")).agg(F.max("documents").alias("most"))
    return counts.join(most, F.col("a") == F.col("of")).select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def align_tokens(documents: DataFrame, byte_definition: bytes, piece_model: bytes) -> tuple[DataFrame, DataFrame]:
    """Figures of every document, and the corpus's linked pairs (a, b, documents, is_best).

    Per document: the tokens of both sides, groups and links; n_best, the links to a token's most frequent
    partner; count_sum, the documents of the linked pair added up over all links; groups_sha256.
    """
    chunks = stored(aligned_chunks(documents, byte_definition, piece_model), "aligned-chunks")
    counts = stored(pair_counts(chunks), "linked-pairs")
    wanted = chunks.select("chunk", F.posexplode("pairs").alias("at", "pair")).select("chunk", "at", "pair.a", "pair.b")
    known = (wanted.join(counts, ["a", "b"]).groupBy("chunk")
             .agg(F.collect_list(F.struct("at", (F.col("documents") * 2 + F.col("is_best").cast("long")).alias("value"))).alias("known")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k].values if pa.types.is_list(batch.column(n).type) else batch.column(n)[k].as_py() for n in batch.schema.names}
                pair, links = unpacked_links(row["links"])
                value = np.zeros(0 if row["known"] is None else len(row["known"]), np.int64)
                if len(value):
                    value[row["known"].field("at").to_numpy()] = row["known"].field("value").to_numpy()
                bounds = np.append(0, np.cumsum(row["n_pairs"].to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"],
                     pa.array(tx.row_sums(links * (value[pair] & 1), bounds)), pa.array(tx.row_sums(links * (value[pair] >> 1), bounds)),
                     row["groups_sha256"]],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    figures = chunks.drop("pairs").join(known, "chunk", "left").mapInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return figures, counts
