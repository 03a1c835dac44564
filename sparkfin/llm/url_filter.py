"""Exact URL filtering with a cascade of Bloom filters.

A list of blocked hosts is encoded so that looking a host up needs neither the list nor a join. The
first filter holds the listed hosts; the second holds the unlisted hosts that the first one lets
pass by mistake; the third the listed hosts that the second one catches by mistake; and so on until
no mistake is left among all hosts of the corpus. A host's answer is the parity of the first filter
that does not know it, which is exact for every host of that corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.llm.store import stored

#: Filters of more than this many bytes in all are not handed to every task; a join takes their place.
MAX_BYTES = 64_000_000
_HASHES = 4


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict, null where none fits.

    A rule (verdict, host, path) fits its host and all subdomains if the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    pick = lambda values: F.coalesce(*[F.when(fit, F.lit(v)) for fit, v in zip(fits, values)], F.lit(None).cast("string"))
    return pick([h + p for _, h, p in ordered]), pick([v for v, _, _ in ordered])


@dataclass
class Cascade:
    """Filters in order: a one-row table of 64-bit words and the number of bits of each."""

    filters: list[tuple[DataFrame, int]]

    def _knows(self, key: Column, level: int) -> Column:
        table, bits = self.filters[level]
        words = table.scalar()
        hit = F.lit(True)
        for bit in _bits(key, level, bits):
            hit = hit & (F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return hit

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; exact for keys of the universe the cascade was built over."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self._knows(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _bits(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * _HASHES + k), key), F.lit(bits)) for k in range(_HASHES)]


def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's words: bits are set per word first, so only words are brought together."""
    set_bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, bits))).alias("bit"))
    words = set_bits.groupBy(F.floor(F.col("bit") / 64).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
    held = words.agg(F.map_from_entries(F.collect_list(F.struct("at", "word"))).alias("held"))
    return held.select(F.transform(F.sequence(F.lit(0), F.lit((bits - 1) // 64)),
                                   lambda at: F.coalesce(F.element_at("held", at), F.lit(0).cast("long"))).alias("words"))


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 8) -> Cascade | None:
    """A cascade that tells the keys of ``listed`` from all other keys of ``universe``.

    Both have one column, ``key``; nulls and repeats are ignored, and listed keys outside the
    universe are left out. Returns None if the filters would exceed ``MAX_BYTES``.
    """
    universe = universe.where("key is not null").distinct()
    marked = listed.where("key is not null").distinct().withColumn("listed", F.lit(True))
    left = stored(universe.join(marked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")
    filters: list[tuple[DataFrame, int]] = []
    size = 0
    while True:
        # The keys to encode are the listed ones at even levels and the others at odd levels.
        level = len(filters)
        own = F.col("listed") == (level % 2 == 0)
        count = left.where(own).count()
        if not count:
            return Cascade(filters)
        bits = 64 * max(1, -(-count * bits_per_key // 64))
        size += bits // 8
        if size > MAX_BYTES:
            return None
        filters.append((stored(_filter(left.where(own), level, bits), "url-filter"), bits))
        # What this filter knows goes on to the next, where the other side's mistakes are encoded.
        left = stored(left.where(own | Cascade(filters)._knows(F.col("key"), level)), "url-keys")


def is_listed(rows: DataFrame, key: str, listed: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the column ``key`` is among ``listed``.

    A null key is not listed. A list too long for filters in memory is joined instead.
    """
    cascade = build_cascade(listed, rows.select(F.col(key).alias("key")))
    if cascade is not None:
        return rows.withColumn(name, F.col(key).isNotNull() & cascade.contains(F.col(key)))
    marked = listed.select(F.col("key").alias("_key")).where("_key is not null").distinct()
    return rows.join(marked, F.col(key) == F.col("_key"), "left").withColumn(name, F.col("_key").isNotNull()).drop("_key")


def hosts_with_words(pages: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """Column key: the hosts that carry one of ``words`` as a part between dots and hyphens."""
    parts = F.split("host", r"[.\-]")
    return pages.where(F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words]))).select(F.col("host").alias("key")).distinct()
