"""Near-duplicate documents: groups of texts whose five-word shingles overlap by 75 % or more.

1. Each text's set of shingles gives a min-hash signature.  Texts with equal
   sets collapse into one.
2. The signature is cut into bands of a few components.  Texts with an equal band
   share a key; of the pairs just at 75 %, all but one in a thousand do.  This
   finds most links, not all.
3. Of each key's texts, all are compared with the smallest id first, and those not
   linked by that with a text of another component, a few times in turn.  Most
   large groups so become one component after a few comparisons per text, even if
   many of their pairs fall just short.
4. All texts, whether they share a key or not, then go through an exact join, which
   finds the links between components: sets that overlap enough share one of their
   rarest shingles (prefix filter), so a passage that many documents quote makes no
   pairs of them.  Sizes and parity bitmaps of the sets rule out most pairs that fall
   just short, and never a similar one.
5. A comparison checks longer b-bit signatures, and then the full sets.

No group is collected and no pairs within a component are made.

Results in odd cases: texts without words have an empty set and link with
nothing; texts of under five words have their whole word sequence as one
shingle; rows with one id are compared by all of their texts; a null id links
with nothing and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm import words
from cartwheel.llm.graphs import components
from cartwheel.llm.steps import written_table
from cartwheel.sources.landing import read_table
from cartwheel.warehouse import shared_folder

SHINGLE = 5
SIMILAR_PERCENT = 75
BANDS, BAND_SIZE = 25, 5
# The b-bit signature: 4 bits of each of 128 min-hashes.  At 75 % similarity they differ
# in 64 bits on average, with a standard deviation of 11, and unrelated texts in 256.
COMPONENTS, BITS = 128, 4
# Before the exact join a link may be missed, so only likely ones are tried.
LIKELY_BITS_APART = 120
# In the exact join, a pair at 75 % similarity differs in more with a chance of 2 in 10**17, like a hash collision.
MOST_BITS_APART = 176
# How often texts are compared with one of another component before the exact join.
MORE_CENTRES = 3
PARITY_BITS = 1024
BUCKET_BITS = 20

_FACTORS = words.mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64)) | np.uint64(1)


def _distinct_shingles(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every distinct shingle, in order of texts."""
    count = len(texts.offsets) - 1
    found = words.words_of(texts)
    hashes = words.Hasher(texts.data, words.LOWER_VALUES)(found.start, found.end)
    sizes = np.bincount(found.text, minlength=count)
    first = np.cumsum(sizes) - sizes
    owner, shingles = [], []
    for n in range(1, SHINGLE + 1):
        windows = words.window_hashes(hashes, n)
        if n < SHINGLE:
            text = np.flatnonzero(sizes == n)
            at = first[text]
        else:
            at = np.flatnonzero(found.text[: len(windows)] == found.text[SHINGLE - 1 :]) if len(windows) else np.zeros(0, np.int64)
            text = found.text[at]
        owner.append(text)
        shingles.append(words.mix(windows[at] + np.uint64(n)))
    text, shingle = np.concatenate(owner), np.concatenate(shingles)
    order = np.argsort(text, kind="stable")
    text, shingle = text[order], shingle[order]
    salt = words.mix(np.arange(count, dtype=np.uint64) + np.uint64(1))
    _, later = words.repeated(shingle ^ salt[text])
    return text[~later], shingle[~later]


_SIGNATURE = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("set_hash", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("bits", T.ArrayType(T.LongType()))]
)


def _sign(piece: pa.Array) -> list[tuple]:
    text, shingle = _distinct_shingles(words.as_texts(piece))
    sizes = np.bincount(text, minlength=len(piece))
    some = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[some]
    lowest = np.zeros((len(some), COMPONENTS), np.uint64)
    sums = np.zeros((len(some), 2), np.uint64)
    if len(some):
        for k, factor in enumerate(_FACTORS):
            lowest[:, k] = np.minimum.reduceat(shingle * factor, starts)
        sums[:, 0] = np.add.reduceat(shingle, starts)
        sums[:, 1] = np.add.reduceat(words.mix(shingle), starts)
    lowest = words.mix(lowest)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(some), 1))
    for k in range(BAND_SIZE):
        keys = words.mix(keys + lowest[:, k * BANDS : (k + 1) * BANDS])
    flags = (lowest[:, :, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    bits = np.packbits(flags.reshape(len(some), -1), axis=1).view(np.int64) if len(some) else np.zeros((0, 8), np.int64)
    out: list[tuple] = [(0, b"", [], [])] * len(piece)
    for row, i in enumerate(some):
        out[i] = (int(sizes[i]), sums[row].tobytes(), keys[row].view(np.int64).tolist(), bits[row].tolist())
    return out


@F.arrow_udf(_SIGNATURE)
def signature(text: pa.Array) -> pa.Array:
    rows = [row for piece in words.slices(text) for row in _sign(piece)]
    kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], _SIGNATURE.names)


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts overlap enough."""
    out = [np.zeros(0, bool)]
    start = 0
    for piece in words.slices(a):
        count = len(piece)
        sets = [_distinct_shingles(words.as_texts(x)) for x in (piece, b.slice(start, count))]
        start += count
        salt = words.mix(np.arange(count, dtype=np.uint64) + np.uint64(1))
        text = np.concatenate([t for t, _ in sets])
        _, later = words.repeated(np.concatenate([s for _, s in sets]) ^ salt[text])
        common = np.bincount(text[later], minlength=count)
        union = np.bincount(text, minlength=count) - common
        out.append((common > 0) & (100 * common >= SIMILAR_PERCENT * union))
    return pa.array(np.concatenate(out))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for piece in words.slices(batch.column("text")):
            _, shingle = _distinct_shingles(words.as_texts(piece))
            counts += np.bincount((shingle >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each of a million buckets of shingles, the magnitude of their count (one byte each)."""
    counts = texts.select("text").mapInArrow(_count_shingles, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.select("bucket", F.least(8 * F.log2("n"), F.lit(255)).cast("int").alias("rank")).toArrow()
    rarity = np.zeros(1 << BUCKET_BITS, np.uint8)
    rarity[table.column("bucket").to_numpy()] = table.column("rank").to_numpy()
    return rarity


_PREFIX = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("parity", T.ArrayType(T.LongType())), T.StructField("keys", T.ArrayType(T.LongType()))])


def _parity(owner: np.ndarray, shingle: np.ndarray, count: int) -> pa.ListArray:
    """For each text a bitmap in which every shingle flips one bit."""
    place, n = np.unique(owner * PARITY_BITS + (shingle % np.uint64(PARITY_BITS)).astype(np.int64), return_counts=True)
    flags = np.zeros(count * PARITY_BITS, np.uint8)
    flags[place[n % 2 == 1]] = 1
    return words.lists(np.full(count, PARITY_BITS // 64), pa.array(np.packbits(flags).view(np.int64)))


def _rare_shingles(rarity):
    """A function from a text to the size and parity bitmap of its set, and its rarest shingles.

    Two similar texts share one of these.
    """

    @F.arrow_udf(_PREFIX)
    def rare(text: pa.Array) -> pa.Array:
        parts = []
        for piece in words.slices(text):
            owner, shingle = _distinct_shingles(words.as_texts(piece))
            rank = rarity.value[(shingle >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
            key = (rank << np.uint64(56)) | (shingle >> np.uint64(8))
            order = np.lexsort((key, owner))
            size = np.bincount(owner, minlength=len(piece))
            count = np.where(size > 0, size + (-size * SIMILAR_PERCENT) // 100 + 1, 0)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            keys = words.lists(count, pa.array(key[order][within < np.repeat(count, size)].view(np.int64)))
            columns = [pa.array(size.astype(np.int32)), _parity(owner, shingle, len(piece)), keys]
            parts.append(pa.StructArray.from_arrays(columns, _PREFIX.names))
        return pa.concat_arrays(parts)

    return rare


def _bits_apart(a: Column, b: Column, bits: int = COMPONENTS * BITS) -> Column:
    out = F.lit(0)
    for k in range(bits // 64):
        out = out + F.bit_count(a[k].bitwiseXOR(b[k]))
    return out


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose texts are similar."""
    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``."""
    shared_folder(docs.sparkSession)
    signed = docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*").checkpoint()
    # Equal sets have equal signatures, so any of them will do.
    alike = signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_hash", "n")
    sets = alike.agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("bits").alias("bits")).checkpoint()

    # Divided by key once, for both the groups and the join with them.
    keys = sets.select("id", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key", "low")
    members = keys.join(shared, "key").checkpoint()
    # As a table its size is known, so that few candidates are sent to the texts and not all texts to them.
    candidates = written_table(members.select("id").distinct())
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id").checkpoint()
    bits = sets.select("id", "bits").join(candidates, "id").checkpoint()

    groups = sets.select("id", F.col("id").alias("component"))
    groups = _compared(members.where("id > low").select("id", "low"), bits, texts, groups)
    open_keys = written_table(members.select("key", "id").join(_mixed_keys(members.join(groups, "id")), "key"))
    for _ in range(MORE_CENTRES):
        placed = open_keys.join(groups, "id")
        # Texts not linked yet are components of their own, and most of these have large ids.
        centre = F.max(F.struct(F.col("component").alias("there"), F.col("id").alias("low")))
        met = placed.join(placed.groupBy("key").agg(centre.alias("c")).select("key", "c.low", "c.there"), "key")
        groups = _compared(met.where("component <> there").select("id", "low"), bits, texts, groups)

    pairs = written_table(_pairs_between(_prefixes(docs, sets, groups)))
    if not pairs.isEmpty():
        paired = written_table(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        texts = docs.select(F.col("doc_id").alias("id"), "text").join(paired, "id").checkpoint()
        groups = _connect(groups, _links(_nearest(pairs, "a", "b_component"), texts))
        groups = _connect(groups, _links(_still_apart(pairs, groups), texts))
    return _labelled(signed, sets, groups)


def _prefixes(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """One text of every set with its component, signature and rarest shingles (``keys``)."""
    rare = _rare_shingles(docs.sparkSession.sparkContext.broadcast(_rarity(docs)))
    placed = sets.select("id", "bits").join(groups.distinct(), "id")
    return written_table(docs.select(F.col("doc_id").alias("id"), rare("text").alias("r")).select("id", "r.*").join(placed, "id"))


def _compared(near: DataFrame, bits: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` after comparing each ``id`` of ``near`` with the closest of its centres (``low``)."""
    close = near.distinct().join(bits, "id").join(bits.select(F.col("id").alias("low"), F.col("bits").alias("low_bits")), "low")
    close = close.select(F.col("id").alias("a"), F.col("low").alias("b"), _bits_apart(F.col("bits"), F.col("low_bits")).alias("apart")).where(F.col("apart") <= LIKELY_BITS_APART)
    return _connect(groups, _links(_nearest(close, "a"), texts))


def _mixed_keys(placed: DataFrame) -> DataFrame:
    """The keys whose texts aren't all in one component.

    Reads ``id`` too, so that a join of ``placed`` with its result can share one shuffle.
    """
    place = F.struct("component", "id")
    return placed.groupBy("key").agg(F.min(place).alias("x"), F.max(place).alias("y")).where("x.component < y.component").select("key")


def _nearest(pairs: DataFrame, *by: str) -> DataFrame:
    """For each ``by``, the pair with the closest signatures."""
    return pairs.groupBy(*by).agg(F.min(F.struct("apart", "b", "a")).alias("p")).select("p.a", "p.b")


def _with_components(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the components ``x`` of ``a`` and ``y`` of ``b``."""
    of = lambda side, name: groups.select(F.col("id").alias(side), F.col("component").alias(name))
    return pairs.select("a", "b").join(of("a", "x"), "a").join(of("b", "y"), "b")


def _still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    return _with_components(pairs, groups).where("x <> y").select("a", "b")


def _connect(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``component``) after joining the components that ``links`` connect."""
    merged = components(_with_components(links, groups).select(F.col("x").alias("a"), F.col("y").alias("b")))
    joined = groups.join(merged.withColumnRenamed("component", "merged"), F.col("component") == F.col("node"), "left")
    return written_table(joined.select("id", F.coalesce("merged", "component").alias("component")))


def _pairs_between(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share a key and may be similar, but lie in different components.

    In each key the texts outside its largest component meet all others, so a
    large component costs no pairs of its own.
    """
    keys = texts.select("id", "component", F.explode("keys").alias("key")).repartition("key")
    placed = written_table(keys.join(_mixed_keys(keys), "key"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("key", "main")
    rows = written_table(placed.join(mixed, "key").join(texts.select("id", "size", "parity", "bits"), "id"))
    x, y = rows.alias("x"), rows.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    apart = _bits_apart(F.col("x.bits"), F.col("y.bits"))
    # A bit that differs stands for a shingle that only one of the sets has.
    different = _bits_apart(F.col("x.parity"), F.col("y.parity"), PARITY_BITS)
    may_be_similar = different * (100 + SIMILAR_PERCENT) <= (F.col("x.size") + F.col("y.size")) * (100 - SIMILAR_PERCENT)
    like_sizes = 100 * F.least("x.size", "y.size") >= SIMILAR_PERCENT * F.greatest("x.size", "y.size")
    between = (F.col("x.key") == F.col("y.key")) & once & (F.col("x.component") != F.col("y.component")) & like_sizes & (apart <= MOST_BITS_APART) & may_be_similar
    pairs = x.where("component <> main").join(y, between)
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("y.component").alias("b_component"), apart.alias("apart")).distinct()


def _labelled(signed: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    of_set = sets.select("set_hash", "n", "id").join(groups.distinct(), "id").select("set_hash", "n", "component")
    named = signed.select("doc_id", "n", "set_hash").join(of_set, ["set_hash", "n"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group, unchanged."""
    gone = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
