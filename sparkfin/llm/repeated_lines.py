"""Repeated and nearly repeated lines, found by SimHash.

A line is taken as its lowered words. Each line gets a 64-bit hash that names its words, and a
64-bit SimHash in which similar lines differ in few bits. The SimHash is cut into five blocks: two
lines that differ in at most three bits agree on at least two whole blocks, so lines are brought
together by every pair of blocks.

One changed word flips many bits of a short line's hash. Lines are therefore also brought together
by their outer parts: some characters from the start and some from the end, three fifths of the line
in all. Lines that differ in one stretch of up to a fifth of their length always agree on one such
pair.

Lines with a key in common are compared letter by letter, and of every connected group only the first
occurrence in the corpus is kept. Keys travel with the line's two hashes only; texts are fetched for
the lines that have something to be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.llm import text as tx
from sparkfin.llm.broadcasts import small_side
from sparkfin.llm.components import connected_groups
from sparkfin.llm.near_duplicates import similar
from sparkfin.llm.store import stored

#: ASCII characters other than letters, digits and the line break.
SEPARATORS = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Four 16-bit counters lie in each number; lines with more words are thinned out.
_LANES, _COUNTED = np.uint64(0x0001000100010001), 65_000
#: Text sketched at a time; numpy is fastest while its arrays stay in the processor's cache.
SKETCH_BYTES = 200_000
#: Keys that a task sorts at a time.
RANGE_KEYS = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _normal(text: Column) -> Column:
    """Lowered words with single spaces between them; line breaks stay."""
    return F.regexp_replace(F.lower(text), SEPARATORS, " ")


def _line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all lines, and the document and number of each."""
    breaks = np.flatnonzero(data == 10) + 1
    count = np.diff(np.searchsorted(breaks, offsets, "right")) + 1
    row = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return np.append(np.sort(np.concatenate([offsets[:-1], breaks])), len(data)), row, number


def simhashes(words: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """SimHash of every line from the hashes of its words; ``line`` is sorted.

    Each different word of a line counts once: in long lines the few commonest words would
    otherwise outweigh all others, and unrelated lines would look alike.
    """
    result = np.zeros(lines, np.uint64)
    once = np.sort((line.astype(np.uint64) << np.uint64(32)) | (words >> np.uint64(32)))
    once = once[np.append(True, once[1:] != once[:-1])[:len(once)]]
    line, words = (once >> np.uint64(32)).astype(np.int64), tx.mix((once << np.uint64(32)) + np.uint64(0x9E3779B9))
    size = np.bincount(line, minlength=lines)
    if len(size) and size.max() > _COUNTED:
        # Chosen by hash, so that similar lines leave out the same words.
        share = np.where(size > _COUNTED, -(-2 * size // _COUNTED), 1)[line].astype(np.uint64)
        chosen = words % share == 0
        line, words = line[chosen], words[chosen]
        size = np.bincount(line, minlength=lines)
    full = np.flatnonzero(size)
    if not len(full):
        return result
    first = (np.cumsum(size) - size)[full]
    for bit in range(16):
        counters = np.add.reduceat((words >> np.uint64(bit)) & _LANES, first)
        for lane in range(4):
            count = (counters >> np.uint64(16 * lane)) & np.uint64(0xFFFF)
            result[full] |= (2 * count > size[full].astype(np.uint64)).astype(np.uint64) << np.uint64(16 * lane + bit)
    return result


def outer_keys(sums: np.ndarray, letters: np.ndarray, first: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Keys of the lines' outer parts, all negative as signed numbers.

    ``letters`` holds the places where characters start, and ``first`` each line's first one of them.
    The parts' sizes follow from the line's length class. Each class reaches a quarter further than
    the one before, and every line also has the keys of the next class, so lines of similar length
    have a class in common.
    """
    keys = np.zeros((len(first), 8), np.uint64)
    level = np.floor(np.log(chars) / np.log(1.25)).astype(np.int64)
    for k in range(8):
        step, fifths = divmod(k, 4)
        size = 1.25 ** (level + step)
        start, end = (np.floor(size * (part / 5)).astype(np.int64) for part in (fifths, 3 - fifths))
        left = tx.span_hash(sums, letters[first], letters[first + start])
        right = tx.span_hash(sums, letters[first + chars - end], letters[first + chars])
        keys[:, k] = tx.mix(tx.mix(left + (4 * (level + step) + fifths + 1).astype(np.uint64)) * np.uint64(31) + right)
    return keys | np.uint64(1 << 63)


def sketched_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, line_no, a hash naming the line's words, its SimHash and the keys of its outer parts.

    A line without words is named by its symbols. Blank lines are left out. Lines of fewer than
    ``min_chars`` characters have no keys, nor have those that a task met shortly before.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches, limit=SKETCH_BYTES):
            bounds, row, number = _line_bounds(data, offsets)
            start, stop, line = tx.words(data, bounds)
            wordless = np.bincount(line, minlength=len(row)) == 0
            kept = tx.WORD_BYTE[data] | (np.repeat(wordless, np.diff(bounds)) & ~_SPACE[data])
            between = stop[:-1][line[1:] == line[:-1]]
            kept[between] = True
            plain = data.copy()
            plain[between] = 32
            place = np.zeros(len(data) + 1, np.int64)
            np.cumsum(kept, out=place[1:])
            ends, plain = place[bounds], plain[kept]
            sums = tx.byte_hashes(plain)
            hashes = tx.span_hash(sums, place[start], place[stop])
            name = tx.span_hash(sums, ends[:-1], ends[1:])
            letters = np.append(np.flatnonzero((plain & 0xC0) != 0x80), len(plain))
            first = np.searchsorted(letters, ends)
            chars = np.where(wordless, 0, np.diff(first))
            filled = np.flatnonzero(np.diff(ends))
            new = np.zeros(len(row), bool)
            new[filled[np.unique(name[filled], return_index=True)[1]]] = True
            keyed = np.flatnonzero(new & (chars >= min_chars))
            keys = outer_keys(sums, letters, first[keyed], chars[keyed]).view(np.int64)
            has = np.zeros(len(row), np.int64)
            has[keyed] = 8
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(has[filled])).astype(np.int32)), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[filled])), pa.array(number[filled].astype(np.int32)), pa.array(name[filled].view(np.int64)),
                 pa.array(simhashes(hashes, line, len(row))[filled].view(np.int64)), lists], ["doc_id", "line_no", "name", "simhash", "outer"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
            .mapInArrow(sketch, "doc_id long, line_no int, name long, simhash long, outer array<long>"))


def block_keys(simhash: np.ndarray) -> np.ndarray:
    """One key for each pair of the hashes' blocks."""
    block = [(simhash >> np.uint64(start)) & np.uint64((1 << size) - 1) for start, size in BLOCKS]
    return np.stack([np.uint64(k << 32) + block[a] * np.uint64(1 << 13) + block[b] for k, (a, b) in enumerate(combinations(range(5), 2))], 1)


def _alike(a: list[str], b: list[str], similarity: float) -> np.ndarray:
    """Whether the edit similarity of each pair of lines reaches ``similarity``."""
    result, left, middles, lengths = np.zeros(len(a), bool), [], [], []
    for k, pair in enumerate(zip(a, b)):
        x, y = (np.frombuffer(line.encode("utf-32-le"), np.uint32) for line in pair)
        short, longest = min(len(x), len(y)), max(len(x), len(y))
        allowed = int((1 - similarity) * longest + 1e-9)
        if longest - short > allowed:
            continue
        # Lines that differ in one short stretch need no alignment.
        differ = np.flatnonzero(x[:short] != y[:short])
        start = differ[0] if len(differ) else short
        differ = np.flatnonzero(x[len(x) - short + start:][::-1] != y[len(y) - short + start:][::-1])
        end = differ[0] if len(differ) else short - start
        if longest - start - end <= allowed:
            result[k] = True
        else:
            left.append(k)
            middles.append((x[start:len(x) - end], y[start:len(y) - end]))
            lengths.append(longest)
    if left:
        result[left] = similar([x for x, _ in middles], [y for _, y in middles], similarity, np.array(lengths))
    return result


def similar_lines(pairs: DataFrame, places: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Those pairs of lines (a, b: names) whose edit similarity reaches ``similarity``; ``places`` has a line for each name."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct(), "wanted-lines")
    wanted = (places.join(small_side(wanted, 1_000_000), "name").groupBy(F.col("line.doc_id").alias("_doc"))
              .agg(F.collect_list(F.struct("line.line_no", "name")).alias("wanted")))
    texts = (documents.select(F.col("doc_id").cast("long").alias("_doc"), F.col("text").cast("string").alias("text"))
             .join(small_side(stored(wanted, "wanted-lines"), 200_000), "_doc")
             .select(F.split("text", "\n").alias("lines"), "wanted").select("lines", F.explode("wanted").alias("it"))
             .select("it.name", F.trim(_normal(F.get("lines", F.col("it.line_no")))).alias("text"))
             .groupBy("name").agg(F.min("text").alias("text")))
    texts = stored(texts, "line-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in tx.pieces(iter([batch]), "x"):
                alike = _alike(part.column("x").to_pylist(), part.column("y").to_pylist(), similarity)
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return (pairs.join(texts.withColumnsRenamed({"name": "a", "text": "x"}), "a").join(texts.withColumnsRenamed({"name": "b", "text": "y"}), "b")
            .where("x is not null and y is not null").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def _close(x: str, y: str, max_bits: int) -> Column:
    """Whether two lines of a key may be similar: always for outer parts, else if their SimHashes are close."""
    return (F.col("key") < 0) | (F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_bits)


def _with_company(hashes: np.ndarray, first: np.ndarray, size: np.ndarray, max_bits: int) -> np.ndarray:
    """Lines that may be similar to another one of their key besides its centre; all lines of large keys count."""
    found = np.repeat(size > 32, size)
    for n in np.unique(size[(size > 2) & (size <= 32)]):
        at = first[size == n][:, None] + np.arange(1, n)
        for step in range(1, n - 1):
            near = np.bitwise_count(hashes[at[:, step:]] ^ hashes[at[:, :-step]]) <= max_bits
            found[at[:, step:][near]] = found[at[:, :-step][near]] = True
    return found


def lines_with_centres(lines: DataFrame, max_bits: int) -> DataFrame:
    """key, name, simhash, centre, close and crowded of every line that shares a key with a smaller name.

    A key's smallest name is its centre. ``close`` tells whether the line is to be compared with it,
    ``crowded`` whether it may be similar to another line of the key; rows with neither are left out.
    Keys are dealt out by hash in ranges of about ``RANGE_KEYS`` and travel many to a row.
    """
    ranges = lines.count() * 18 // RANGE_KEYS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, simhash = (batch.column(c).to_numpy().view(np.uint64) for c in ("name", "simhash"))
            outer = batch.column("outer").flatten().to_numpy().view(np.uint64).reshape(-1, 8)
            rows = [np.stack([keys.ravel(), np.repeat(name, keys.shape[1]), np.repeat(hashes, keys.shape[1])], 1)
                    for keys, hashes in ((block_keys(simhash), simhash), (outer, np.zeros_like(simhash)))]
            rows = np.concatenate(rows)
            part = (tx.mix(rows[:, 0] * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(ranges)).astype(np.int64)
            rows = rows[np.argsort(part, kind="stable")]
            ends = np.append(0, np.cumsum(np.bincount(part, minlength=ranges)))
            full = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array([rows[ends[k]:ends[k + 1]].T.tobytes() for k in full], pa.binary())], ["range", "rows"])

    def centres(table: pa.Table) -> pa.Table:
        key, name, simhash = np.concatenate([np.frombuffer(rows, np.uint64).reshape(3, -1) for rows in table.column("rows").to_pylist()], 1)
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        order = order[np.append(False, same) | np.append(same, False)]
        order = order[np.lexsort((name[order], key[order]))]
        key, name, simhash = key[order], name[order], simhash[order]
        new = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))[:len(key)]
        key, name, simhash = key[new], name[new], simhash[new]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        size = np.diff(np.append(first, len(key)))
        centre = np.repeat(first, size)
        close = np.bitwise_count(simhash ^ simhash[centre]) <= max_bits
        crowded = _with_company(simhash, first, size, max_bits)
        kept = np.flatnonzero((centre != np.arange(len(key))) & (close | crowded))
        columns = [x[kept].view(np.int64) for x in (key, name, simhash)] + [name[centre[kept]].view(np.int64), close[kept], crowded[kept]]
        return pa.table([pa.array(x) for x in columns], ["key", "name", "simhash", "centre", "close", "crowded"])

    return (lines.where(F.size("outer") > 0).select("name", "simhash", "outer").mapInArrow(deal, "range long, rows binary")
            .groupBy("range").applyInArrow(centres, "key long, name long, simhash long, centre long, close boolean, crowded boolean"))


def repeated_lines(documents: DataFrame, similarity: float = 0.8, min_chars: int = 10, max_bits: int = 12) -> DataFrame:
    """doc_id and removed: the numbers (from 0, sorted) of its lines that repeat an earlier one.

    Only documents with such lines are returned. Earlier means a smaller (doc_id, line number).
    Blank lines are never removed. Lines of fewer than ``min_chars`` characters go only if an earlier
    line has the same words. Lines that differ in several places are compared if their SimHashes
    differ in at most ``max_bits`` bits and agree on two blocks. Rows that repeat a doc_id count as
    one document.
    """
    lines = stored(sketched_lines(documents, min_chars), "lines")
    place = F.struct("doc_id", "line_no")
    places = stored(lines.groupBy("name").agg(F.min(place).alias("line")), "different-lines")
    members = stored(lines_with_centres(lines, max_bits), "line-key-members")
    pairs = stored(members.where("close").select(F.col("centre").alias("a"), F.col("name").alias("b")).distinct(), "line-pairs")
    links = stored(similar_lines(pairs, places, documents, similarity), "line-links")
    groups = connected_groups(links)
    # Lines that stay apart from their key's centre are compared with the key's other lines.
    group_of = lambda line: groups.select(F.col("id").alias(line), F.col("group").alias(f"{line}_group"))
    placed = (members.where("crowded").join(group_of("name"), "name", "left").join(group_of("centre"), "centre", "left")
              .select("key", "name", "simhash", F.coalesce("name_group", "name").alias("group"), F.coalesce("centre_group", "centre").alias("centre_group")))
    placed = stored(placed, "placed-lines")
    apart = placed.where(F.col("group") != F.col("centre_group")).select("key", F.col("name").alias("other"), F.col("simhash").alias("other_hash"), F.col("group").alias("other_group"))
    rest = (placed.join(apart, "key")
            .where((F.col("group") != F.col("other_group")) & _close("simhash", "other_hash", max_bits)
                   & ((F.col("name") < F.col("other")) | (F.col("group") == F.col("centre_group")))))
    rest = stored(rest.select(F.col("name").alias("a"), F.col("other").alias("b")).distinct(), "line-pairs")
    if not rest.isEmpty():
        known = groups.select(F.col("id").alias("a"), F.col("group").alias("b"))
        groups = connected_groups(known.unionByName(similar_lines(rest, places, documents, similarity)))
    # A line goes if an equal line came before, or if its words first occurred after its group's first line.
    first = (places.join(groups.withColumnRenamed("id", "name"), "name")
             .groupBy("group").agg(F.min("line").alias("kept"), F.collect_list("name").alias("names")).select(F.explode("names").alias("name"), "kept"))
    keep = places.join(first, "name", "left").select("name", F.coalesce("kept", "line").alias("kept"))
    return (lines.join(keep, "name").where(place != F.col("kept"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed")))


def without_repeated_lines(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents without the lines that ``removed`` lists; ones left with no text at all are dropped.

    Every column and its order stay; a column n_chars, if there is one, is set to the new length.
    """
    numbers = removed.select(F.col("doc_id").alias("_doc"), F.col("removed").alias("_removed"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_removed", k)), "\n")
    out = (documents.join(small_side(stored(numbers, "removed-lines")), F.col("doc_id") == F.col("_doc"), "left")
           .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
           .where(F.col("_removed").isNull() | (F.trim("text") != "")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*documents.columns)
