"""Finding documents that contain passages of a benchmark, tolerating changed words.

Texts are compared as sequences of lower-cased words.  Spaced seeds find where to
compare: a mask takes four of up to seven consecutive words and ignores those
between.  If at most two of eight consecutive words are changed, then one of the
three masks meets unchanged words only, wherever the changes are; and a passage of
eight words or more with at most a quarter of them changed has such a place.  So the
words under each mask are hashed, in the benchmark and in the documents, and joined.
Every hit gives a diagonal, i.e. where in the document the benchmark passage would
begin; there the words are compared one by one.  A document is contaminated by a passage if
the equal words on one diagonal make up at least ``share`` of the passage, or those
on several, as after an inserted word.  Of several, only diagonals with most of
eight consecutive words equal count, as long texts share many short phrases, and
each word of the passage counts once, however often the document repeats it.

Results in odd cases: null and empty texts match nothing; passages of under eight
words match only word for word, as too many texts share most of so few words;
repeated passages count once per ``item_id``; rows with the same id and text get the same result.  With a ``share``
under three quarters, passages with more changed words may be missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.landing import read_table

# Positions of consecutive words that the seeds compare; they ignore the others.
MASKS = ((0, 1, 2, 4), (0, 1, 3, 6), (0, 3, 4, 5))
SPAN, MOST_OF_SPAN = 8, 6
SHARE = 0.75
# Benchmark places that are broadcast, at about 40 bytes each; a larger benchmark is shuffled.
MOST_BROADCAST = 2_000_000


def words_of(text: Column) -> Column:
    """The lower-cased words of a text."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _seeds(rows: DataFrame, masks: dict[tuple[int, ...], Column], *keys: str) -> DataFrame:
    """``keys``, ``at`` and ``seed`` for every place of the column ``words`` and every mask whose condition holds."""
    hashed = rows.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("w")).withColumn("n", F.size("w"))
    # One row per place comes first, as Spark compiles the hashes of rows, but not those within array functions.
    places = hashed.select(*keys, "w", "n", F.explode(F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1))).alias("at"))

    def seed(mask: tuple[int, ...], condition: Column) -> Column:
        under = [F.get("w", F.col("at") + p) for p in mask]
        return F.when(condition & (F.col("at") + mask[-1] < F.col("n")), F.xxhash64(F.lit(hash(mask)), *under))

    return places.select(*keys, "at", F.explode(F.array(*[seed(m, c) for m, c in masks.items()])).alias("seed")).where("seed IS NOT NULL")


def _mostly_equal(equal: Column) -> Column:
    """Whether most of some eight consecutive flags are set."""
    return F.exists(F.transform(equal, lambda _, i: i), lambda i: F.size(F.filter(F.slice(equal, i + 1, SPAN), lambda x: x)) >= MOST_OF_SPAN)


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``id`` and ``mark`` (id and text hash of a document), ``item_id`` and ``matched``: the
    share of the passage's words that the document has in place, for every document and passage with a seed hit."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    length = F.size(words_of(F.col("text")))
    size, short = benchmark.select(F.sum(F.length("text")), F.collect_set(F.when(length.between(1, SPAN - 1), length))).first()
    masks = {mask: F.col("n") >= SPAN for mask in MASKS} | {tuple(range(n)): F.col("n") == n for n in short}
    own = _seeds(items, masks, "item_id").select("item_id", F.col("at").alias("item_at"), "seed")
    if (size or 0) * len(masks) <= 2 * MOST_BROADCAST:  # a word and its space take two characters at least
        own = F.broadcast(own)
    identity = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark")]
    rows = docs.select(*identity, words_of(F.col("text")).alias("words"))
    hits = _seeds(rows, dict.fromkeys(masks, F.lit(True)), "id", "mark").join(own, "seed")
    diagonals = hits.select("id", "mark", "item_id", (F.col("at") - F.col("item_at")).alias("begin")).distinct()

    texts = docs.select(*identity, "text").dropDuplicates(["id", "mark"])
    same = diagonals["id"].eqNullSafe(texts["id"]) & (diagonals["mark"] == texts["mark"])
    beside = diagonals.join(texts, same).select(diagonals["id"], diagonals["mark"], "item_id", "begin", words_of(F.col("text")).alias("there"))
    passages = items.select(F.col("item_id").alias("of"), "words").dropDuplicates()
    aligned = beside.join(passages, F.col("item_id").eqNullSafe(F.col("of")))
    skipped = F.greatest(-F.col("begin"), F.lit(0))
    facing = F.slice("there", F.greatest("begin", F.lit(0)) + 1, F.size("words") - skipped)
    passage = F.slice("words", skipped + 1, F.size("words"))
    equal = F.zip_with(facing, passage, lambda a, b: a.eqNullSafe(b)).alias("equal")
    compared = aligned.select("id", "mark", "item_id", F.xxhash64("words").alias("passage"), F.size("words").alias("n"), skipped.alias("skipped"), equal)
    # Where in the passage the equal words are.
    places = F.filter(F.transform("equal", lambda x, i: F.when(x, i + F.col("skipped"))), lambda i: i.isNotNull())
    scored = compared.select("id", "mark", "item_id", "passage", "n", places.alias("places"), _mostly_equal(F.col("equal")).alias("firm"))
    together = F.size(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("firm"), F.col("places"))))))
    most = F.greatest(F.max(F.size("places")), together)
    return scored.groupBy("id", "mark", "item_id", "passage", "n").agg(most.alias("most")).select("id", "mark", "item_id", (F.col("most") / F.col("n")).alias("matched"))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``id``, ``mark`` and the sorted ``items`` of the documents that contain passages."""
    found = overlaps(docs, benchmark).where(F.col("matched") >= share)
    return found.groupBy("id", "mark").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, unchanged."""
    found = contaminated(docs, benchmark, share)
    rows = docs.alias("d")
    same = F.col("d.doc_id").eqNullSafe(found["id"]) & (F.xxhash64("d.text") == found["mark"])
    return rows.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark passages it contains."""
    docs = read_table(spark, tables_dir, "documents")
    found = contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("own"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["own"] == found["mark"]), "left")
    return joined.select("doc_id", F.col("items").isNotNull().alias("contaminated"), "items")
