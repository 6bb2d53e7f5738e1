"""From raw lines to parsed documents.

A line is a document when its body, apart from JSON white space at either end,
is exactly one strict JSON object.  Everything else (blank lines, ``null``,
arrays, broken or single-quoted text, trailing text, a byte-order mark) is a
bad line: it is set aside for inspection and never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import is_json_object, json_trim, utc_wall_time
from cartwheel.functions.json import STRICT_JSON_OPTIONS
from cartwheel.schemas import FEED_DOCUMENTS
from cartwheel.sources.landing import any_feed, feed_of, load_identity, routed_to, spread_for_parsing

# Documents are read with the same strict options the validity test used.
JSON_OPTIONS = {k: v for k, v in STRICT_JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, computed exactly once per row where they stand.

    The optimizer would otherwise inline a costly expression (the JSON test or
    parse) into every filter that reads it and push those filters below the
    spread of the input, running the parse several times in few tasks.  A
    one-element ``inline`` is a generator, which filters are not pushed
    through, so the work stays here and runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def classify_lines(lines: DataFrame, feed: str | tuple[str, ...] | None = None, *, spread: bool = True) -> DataFrame:
    """Routed lines with ``feed``, the trimmed text ``_text`` and ``is_document``.

    With one ``feed`` given, only its lines are kept (the path test is a plain
    substring predicate on the scan); with several, only theirs, before any
    JSON work.  ``spread`` deals a small scan out over the cluster first; it
    is for plain scans, as it looks at the number of their splits.
    """
    path = F.col("path")
    if isinstance(feed, str):
        routed = lines.where(routed_to(path, feed)).withColumn("feed", F.lit(feed))
    else:
        routed = lines.where(any_feed(path)).withColumn("feed", feed_of(path))
        if feed is not None:
            routed = routed.where(F.col("feed").isin(*feed))
    text = evaluate_once(spread_for_parsing(routed) if spread else routed, _text=json_trim(F.col("body")))
    return evaluate_once(text, is_document=is_json_object(F.col("_text")))


def parse_feed(lines: DataFrame) -> DataFrame:
    """For every routed line: path, line_no, feed and whether it is one JSON document."""
    return classify_lines(lines).select("path", "line_no", "feed", "is_document")


def bad_lines(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Routed lines that are not one JSON document, body unchanged."""
    return classify_lines(lines, feed).where(~F.col("is_document")).select("path", "line_no", "feed", "body")


def parsed_lines(lines: DataFrame, feeds: tuple[str, ...], *, spread: bool = True) -> DataFrame:
    """Routed lines of ``feeds``, classified and parsed in a single pass.

    Columns: path, line_no, feed, load_id, updated_at, is_document, one
    ``doc_<feed>`` column per feed (the parsed struct, set only for that
    feed's documents) and ``body`` (bad lines only).  A load generates every
    table's rows and the quarantine from this in one pass.
    """
    if len(feeds) == 1:
        classified = classify_lines(lines, feeds[0], spread=spread)
    else:
        classified = classify_lines(lines, None if len(feeds) == len(FEED_DOCUMENTS) else feeds, spread=spread)
    is_doc = F.col("is_document")
    parsed = evaluate_once(
        classified,
        **{
            f"doc_{feed}": F.when(is_doc & (F.col("feed") == feed), F.from_json(F.col("_text"), FEED_DOCUMENTS[feed], JSON_OPTIONS))
            for feed in feeds
        },
    )
    return parsed.select(
        "path",
        "line_no",
        "feed",
        load_identity(F.col("path"), F.col("modified_at")).alias("load_id"),
        utc_wall_time(F.col("modified_at")).alias("updated_at"),
        is_doc,
        *[f"doc_{feed}" for feed in feeds],
        F.when(~is_doc, F.col("body")).alias("body"),
    )


def feed_documents(lines: DataFrame, feed: str) -> DataFrame:
    """Parsed documents of one feed.

    Columns: path, line_no, load_id, updated_at (the file's modification time
    as UTC wall time) and ``doc`` (the feed's document struct).  Absent keys
    read as NULL; a value of an unexpected JSON type reads as NULL without
    losing the rest of the document.
    """
    classified = classify_lines(lines, feed).where(F.col("is_document"))
    parsed = evaluate_once(classified, doc=F.from_json(F.col("_text"), FEED_DOCUMENTS[feed], JSON_OPTIONS))
    return parsed.select(
        "path",
        "line_no",
        load_identity(F.col("path"), F.col("modified_at")).alias("load_id"),
        utc_wall_time(F.col("modified_at")).alias("updated_at"),
        "doc",
    )
