"""Allowing or blocking web pages by rules and by a list of hosts, kept in cascades of Bloom filters."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agripanel.session import cut_lineage

# Hosts that one cascade covers, on average, and bytes of all cascades that executors hold at a time.
PART_HOSTS = 1 << 18
MOST_BYTES = 64 << 20


class Level(NamedTuple):
    """A Bloom filter: ``hashes`` slots a key among the bits of ``bits``."""

    hashes: int
    bits: np.ndarray


def _slots(keys: np.ndarray, level: int, number: int, size: int) -> np.ndarray:
    """The slot that a level's hash function of this number gives each key, a pair of 64-bit hashes."""
    with np.errstate(over="ignore"):
        x = keys[:, 0] + keys[:, 1] * np.uint64(2 * (64 * level + number) + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) % np.uint64(size)


def passes(keys: np.ndarray, level: int, one: Level) -> np.ndarray:
    """Which keys a level may hold."""
    found = np.ones(len(keys), bool)
    for number in range(one.hashes):
        slot = _slots(keys, level, number, 8 * len(one.bits))
        found &= (one.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("uint8")) & 1 == 1
    return found


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[Level]:
    """Levels that part ``listed`` keys exactly from all ``others``.

    The first level holds the listed keys.  Each next one holds the keys of the other kind that
    the level before let through, until none is left.  A level is sized so that it lets through
    about half as many keys as it holds.
    """
    cascade: list[Level] = []
    own, against = listed, others
    while len(own):
        rate = min(0.5, len(own) / (2 * max(len(against), 1)))
        hashes = min(max(1, round(-math.log2(rate))), 63)
        bits = np.zeros(max(8, math.ceil(len(own) * hashes / math.log(2) / 8)), "uint8")
        for number in range(hashes):
            slot = _slots(own, len(cascade), number, 8 * len(bits))
            np.bitwise_or.at(bits, slot >> np.uint64(3), np.uint8(1) << (slot & np.uint64(7)).astype("uint8"))
        cascade.append(Level(hashes, bits))
        own, against = against[passes(against, len(cascade) - 1, cascade[-1])], own
    return cascade


def is_listed(keys: np.ndarray, cascade: list[Level]) -> np.ndarray:
    """Whether each key of the universe is a listed one: if the number of levels it passes is odd."""
    listed, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, one in enumerate(cascade):
        left = left[passes(keys[left], level, one)]
        listed[left] = level % 2 == 0
    return listed


def _keys(a: pd.Series, b: pd.Series) -> np.ndarray:
    return np.column_stack([a.to_numpy("int64"), b.to_numpy("int64")]).view("uint64")


def _hashes(host: Column) -> list[Column]:
    return [F.xxhash64(host).alias("a"), F.xxhash64(host, F.lit(1)).alias("b")]


def host_cascades(hosts: DataFrame, listed: DataFrame, part_hosts: int = PART_HOSTS) -> tuple[DataFrame, int]:
    """Cascades over all distinct ``hosts``, one for each part of them, and the number of parts.

    A host is listed if ``listed`` has it or a domain that it belongs to.  Parts follow a hash, so each
    is built in a task of its own from a bounded number of hosts.
    """
    names = F.split("host", r"\.")
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    hosts = cut_lineage(hosts.select("host").where("host <> ''").distinct())
    hit = (hosts.select("host", F.explode(domains).alias("domain"))
           .join(listed.select(F.col("host").alias("domain")).distinct(), "domain", "left_semi").select("host").distinct())
    marked = hosts.join(hit.withColumn("listed", F.lit(True)), "host", "left").select(*_hashes(F.col("host")), F.col("listed").isNotNull().alias("listed"))
    parts = max(1, -(-hosts.count() // part_hosts))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, own = _keys(rows["a"], rows["b"]), rows["listed"].to_numpy(bool)
        levels = build_cascade(keys[own], keys[~own])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "levels": [[{"hashes": x.hashes, "bits": x.bits.tobytes()} for x in levels]]})

    return (marked.withColumn("part", F.pmod("a", F.lit(parts))).groupBy("part")
            .applyInPandas(build, "part long, levels array<struct<hashes: int, bits: binary>>")), parts


def with_listed(pages: DataFrame, listed: DataFrame, part_hosts: int = PART_HOSTS, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Add the column ``listed`` to rows with a ``host``: whether that host, or a domain above it, is listed.

    The answer is exact for every host, since the cascades are built over all of them, and no page is
    joined or moved.  Executors hold at most about ``most_bytes`` of cascades; where all take more, the
    rows are read once for each batch of parts.
    """
    cascades, parts = host_cascades(pages, listed, part_hosts)
    cascades = cut_lineage(cascades)
    total = cascades.agg(F.sum(F.aggregate("levels", F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x["bits"])))).first()[0] or 0
    batches = min(parts, max(1, -(-total // most_bytes)))
    part = F.pmod(F.xxhash64("host"), F.lit(parts))

    def tested(batch: int) -> DataFrame:
        own = {r["part"]: [Level(x["hashes"], np.frombuffer(x["bits"], "uint8")) for x in r["levels"]]
               for r in cascades.where(F.col("part") % batches == batch).toLocalIterator()}
        sent = pages.sparkSession.sparkContext.broadcast(own)

        @F.pandas_udf("boolean")
        def test(a: pd.Series, b: pd.Series, part: pd.Series) -> pd.Series:
            keys, out = _keys(a, b), np.zeros(len(a), bool)
            for number, rows in part.groupby(part).indices.items():
                out[rows] = is_listed(keys[rows], sent.value.get(number, []))
            return pd.Series(out)

        rows = pages if batches == 1 else pages.where(part % batches == batch)
        return rows.withColumn("listed", (F.col("host") != "") & test(*_hashes(F.col("host")), part))

    out = tested(0)
    for batch in range(1, batches):
        out = out.unionByName(tested(batch))
    return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path of a URL; both are empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame, part_hosts: int = PART_HOSTS,
               most_bytes: int = MOST_BYTES) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``rules`` are hand-kept exceptions: verdict, host and path.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest one decides; of equally long
    ones, that with the longer host.  Where no rule fits, pages are blocked whose host is in
    ``listed`` (a column ``host``) or belongs to a domain there, see ``with_listed``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and ``verdict`` of every row.
    Null URLs and those without ``://`` have an empty host, which no rule fits and no list holds.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = lambda h, p: ((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p)
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    found = F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered],
                       F.lit(None).cast("struct<rule: string, verdict: string>"))
    return (with_listed(rows, listed, part_hosts, most_bytes).withColumn("found", found)
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")))
