"""Near-duplicate documents by MinHash with tensored bands and exact verification."""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from agripanel.llm.components import components
from agripanel.session import cut_lineage

SHINGLE_WORDS = 5
# Least similarity, in hundredths: linked if 100 * common >= 75 * all shingles.
LEAST_SIMILAR = 75
# Bands on each side.  Every left band is paired with every right one: 100 tables from 40 hashes.
BANDS = 10
BAND_HASHES = 2
HASHES = 2 * BANDS * BAND_HASHES
FACTORS = np.random.default_rng(1).integers(0, 2**31, HASHES, "uint32") * np.uint32(2) + np.uint32(1)
# Bits in the outline of a shingle set, in words of 64.
OUTLINE_WORDS = 16
# Size of the bitmap that tells which documents are candidates: words of 64 bits.
FILTER_WORDS = 1 << 15


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are parted by ASCII white space, and A to Z are lower-cased.  Fewer words than a
    shingle has make one shingle together; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], "uint64")
    hashes = np.fromiter(map(xxh3_64_intdigest, words), "uint64", len(words))
    n, out = len(words) - SHINGLE_WORDS + 1, hashes[:len(words) - SHINGLE_WORDS + 1].copy()
    for i in range(1, SHINGLE_WORDS):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
    out ^= out >> np.uint64(32)
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two full shingle sets are similar enough to link their documents."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= LEAST_SIMILAR * (len(a) + len(b) - common)


def bands(hashes: np.ndarray) -> np.ndarray:
    """The bands of a shingle set: each joins the least values of a few hash functions."""
    least = np.full(HASHES, np.iinfo("uint32").max, "uint32")
    short = (hashes >> np.uint64(16)).astype("uint32")
    for start in range(0, len(short), 4096):
        np.minimum(least, (short[start:start + 4096, None] * FACTORS).min(axis=0), out=least)
    return least.view("int64")


def outline(hashes: np.ndarray) -> np.ndarray:
    """A bit for each slot that an odd number of the shingles falls into.

    Every bit in which two outlines differ takes a shingle that only one of the sets has.
    """
    slots = (hashes % np.uint64(64 * OUTLINE_WORDS)).astype("int64")
    return np.packbits(np.bincount(slots, minlength=64 * OUTLINE_WORDS).astype("uint8") & 1).view("int64")


def signatures(texts: pd.Series) -> pd.DataFrame:
    """Set size, digest, bands and outline of each text; all but the size are null for texts without words."""
    rows = []
    for text in texts:
        hashes = shingles(text)
        rows.append((len(hashes), xxh3_128_digest(hashes.tobytes()), bands(hashes), outline(hashes))
                    if len(hashes) else (0, None, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "outline"])


def texts_similar(a: pd.Series, b: pd.Series) -> pd.Series:
    known = lru_cache(512)(shingles)  # a text comes with many partners
    return pd.Series([similar(known(x), known(y)) for x, y in zip(a, b, strict=True)], dtype="bool")


def _shared(keys: DataFrame) -> DataFrame:
    """The keys that more than one document has."""
    return cut_lineage(keys.groupBy("key").agg(F.min("node").alias("node"), F.max("node").alias("last"))
                       .where("node <> last").select("key"))


def _may_link(a: str, b: str) -> Column:
    """Whether two sets can be similar, given how much of each others have too."""
    most = F.least(f"{a}_common", f"{b}_common")
    return 100 * most >= LEAST_SIMILAR * (F.col(f"{a}_size") + F.col(f"{b}_size") - most)


def _outlines_allow(a: str, b: str) -> Column:
    """Whether two sets can be similar, given in how many bits their outlines differ."""
    differ = [F.bit_count(F.col(f"{a}_outline")[i].bitwiseXOR(F.col(f"{b}_outline")[i])) for i in range(OUTLINE_WORDS)]
    apart = reduce(Column.__add__, differ)
    return (100 + LEAST_SIMILAR) * apart <= (100 - LEAST_SIMILAR) * (F.col(f"{a}_size") + F.col(f"{b}_size"))


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents in ``ids``, and of few others.

    A bitmap of fixed size keeps most other texts out of later shuffles.
    """
    slot = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(64 * FILTER_WORDS))
    word, bit, one = (F.col("slot") / 64).cast("long"), F.col("slot").cast("int") % 64, F.lit(1).cast("long")
    used = (ids.select(slot.alias("slot")).groupBy(word.alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("bits")))
    return (docs.select(F.col("doc_id").alias("id"), "text").withColumn("slot", slot).withColumn("word", word)
            .join(F.broadcast(used), "word")
            .where(F.call_function("shiftright", "bits", bit).bitwiseAND(one) == 1).select("id", "text"))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole texts are similar."""
    pairs = cut_lineage(pairs)
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    check = F.pandas_udf(texts_similar, "boolean")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(check("text_a", "text_b")).select("a", "b")


def _own_shingles(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """How many shingles each document in ``ids`` shares with none of the others there."""
    # Otherwise Spark also hashes every text in a filter of its own, below the joins, to skip empty arrays.
    hashes = F.pandas_udf(lambda texts: pd.Series([shingles(x).view("int64") for x in texts]), "array<long>").asNondeterministic()
    texts = _texts(docs, ids.select(F.col("node").alias("id")))
    found = texts.join(ids, texts["id"] == ids["node"]).select("node", hashes("text").alias("hashes"))
    return (found.select("node", F.explode("hashes").alias("hash"))
            .groupBy("hash").agg(F.min("node").alias("node"), F.max("node").alias("last"))
            .where("node = last").groupBy("node").agg(F.count("*").alias("own")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    1. Documents with equal sets become one class, whatever their number.
    2. Each class gets 10 left and 10 right bands of two minhashes.  Table keys pair them,
       which gives 100 tables from 40 hashes.  Only classes that share a single band with
       another make such keys.
    3. Shingles that only one of all candidates has are in no intersection.  What is left of
       two sets bounds their similarity, and pairs that cannot reach the least are dropped;
       so documents that just share a passage cost no comparison.  Under each key, every
       class is compared with the one that has the fewest shingles of its own.  Classes that
       are then still in another component are held against all others under the key, and
       compared if their outlines differ in few enough bits.  A large group of copies costs
       about one comparison a member, and no link is left out.
    4. Links count only if the full sets of both whole texts are similar.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reached) and ``kept``.  Texts that are null or have no words are linked with nothing.  Rows
    with a null ``doc_id`` are compared with nothing and kept, with a null component.
    """
    signature = F.pandas_udf(signatures, "n_shingles long, digest binary, bands array<long>, outline array<long>")
    sets = cut_lineage(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
    known = sets.where("doc_id is not null and digest is not null")
    classes = cut_lineage(known.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
        F.first("bands").alias("bands"), F.first("outline").alias("outline")))

    single = classes.select("node", "size", F.posexplode("bands").alias("place", "band"))
    single = single.select("node", "size", F.xxhash64("place", "band").alias("key"))
    near = single.join(_shared(single), "key", "left_semi").select("node").distinct()
    left, right = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = (classes.join(near, "node", "left_semi")
            .select("node", "size", F.posexplode(left).alias("i", "left"), right.alias("right"))
            .select("node", "size", "i", "left", F.posexplode("right").alias("j", "right"))
            .select("node", "size", F.xxhash64("i", "left", "j", "right").alias("key")))
    members = cut_lineage(keys.join(_shared(keys), "key", "left_semi"))

    met = cut_lineage(members.select("node").distinct())
    own = cut_lineage(met.join(_own_shingles(met, docs), "node", "left").select("node", F.coalesce("own", F.lit(0)).alias("own")))
    side = lambda name, *more: F.struct(*more, F.col("node").alias(name), F.col("size").alias(f"{name}_size"),
                                        (F.col("size") - F.col("own")).alias(f"{name}_common"))
    members = members.join(own, "node").select("key", side("a", (F.col("own") / F.col("size")).alias("rare")).alias("member"))
    centres = members.groupBy("key").agg(F.min("member").alias("c"))
    centres = cut_lineage(centres.select("key", F.col("c.a").alias("b"), F.col("c.a_size").alias("b_size"), F.col("c.a_common").alias("b_common")))
    members = cut_lineage(members.select("key", "member.a", "member.a_size", "member.a_common").join(centres, "key"))
    links = cut_lineage(_verified(members.where("a <> b").where(_may_link("a", "b")).select("a", "b").distinct(), docs))
    groups = components(links)

    placed = (met.join(classes.select("node", "outline"), "node").join(groups, "node", "left")
              .select("node", "outline", F.coalesce("component", "node").alias("in")))
    members = (members.join(placed.select(F.col("node").alias("a"), F.col("in").alias("a_in"), F.col("outline").alias("a_outline")), "a")
               .join(centres.select("key", "b").join(placed.select(F.col("node").alias("b"), F.col("in").alias("b_in")), "b").select("key", "b_in"), "key"))
    parts = ("", "_size", "_common", "_in", "_outline")
    members = cut_lineage(members.select("key", *[f"a{c}" for c in parts], (F.col("a") == F.col("b")).alias("centre"),
                                         (F.col("a_in") != F.col("b_in")).alias("apart"))).where("not centre")
    others = members.select("key", *[F.col(f"a{c}").alias(f"b{c}") for c in parts], F.col("apart").alias("b_apart"))
    rest = (members.where("apart").join(others, "key").where("a_in <> b_in and (not b_apart or a < b)")
            .where(_may_link("a", "b")).where(_outlines_allow("a", "b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = components(links.unionByName(_verified(rest, docs)))

    named = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (sets.join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all columns.

    Rows repeated under one ``doc_id`` are one document and leave one row; rows with a null
    ``doc_id`` stay.
    """
    lost = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(lost, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
