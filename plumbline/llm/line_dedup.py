"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from plumbline.errors import SettingsError
from plumbline.llm.frames import salted_join, packed, stored, text_or_empty, unpack_row

_KEEP_AGGREGATES = {
    "smallest": F.min,
    "largest": F.max,
    "none": lambda _: lit(None).cast("long"),
}


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    keep: str = "smallest",
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, the text with lines that are common in the corpus removed.

    Text is split on line feeds, and lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A line
    is common if its normalized form has at least `min_length` characters and occurs in at least `min_documents`
    documents. `keep` selects the document that retains it: the one with the "smallest" or "largest" id, or "none".
    Finding common lines shuffles only hashes and line numbers; the texts are shuffled once, for reassembly.

    A null or empty text is one empty line. Documents are counted by id, so duplicate rows count once and get the same
    result. Rows with a null id count as one document, which never retains a common line. Long texts and lines are
    hashed in full, and empty input produces empty output.
    """
    if keep not in _KEEP_AGGREGATES:
        raise SettingsError(f"keep must be one of: {', '.join(_KEEP_AGGREGATES)}.")
    # A struct join key is null-safe on the id, and the hash distinguishes different texts that share an id.
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    rows = packed(docs, document=doc_key)

    keyed_docs = docs.select(doc_key.alias("document"), "text")
    lines = keyed_docs.select(
        "document", posexplode(_lines(text_or_empty())).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(string.whitespace))).filter(
        length("line") >= min_length
    )
    line_hashes = stored(
        trimmed.select("document", "position", _hash_line(col("line")).alias("hash"))
    )

    per_doc_counts = line_hashes.groupBy("hash", "document.doc_id").count()
    line_stats = per_doc_counts.groupBy("hash").agg(
        count("*").alias("documents"),
        F.sum("count").alias("count"),
        _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
    )
    common_lines = stored(line_stats.filter(col("documents") >= min_documents))
    matched = salted_join(
        line_hashes,
        common_lines.select("hash", "keeper"),
        "hash",
        "document",
        counts=common_lines,
    )
    lines_to_drop = matched.filter(
        coalesce(col("document.doc_id") != col("keeper"), lit(True))
    )
    dropped_positions = lines_to_drop.groupBy("document").agg(
        collect_set("position").alias("dropped")
    )

    joined = rows.join(dropped_positions, "document", "left").withColumns(
        {
            "lines": _lines(coalesce("row.text", lit(""))),
            "dropped": coalesce("dropped", array()),
        }
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    output_cols = {
        "n_lines": size("lines").cast("long"),
        "n_dropped": size("dropped").cast("long"),
        "kept_text": array_join(
            transform(kept_positions, lambda position: col("lines")[position]), "\n"
        ),
    }
    return unpack_row(joined, output_cols)


def _lines(text: Column) -> Column:
    return split(text, "\n", -1)


def _hash_line(line: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of a trimmed line, with A-Z lowercased.

    `lower` is faster than `translate`, but only gives the same result for ASCII lines.
    """
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return unhex(substring(sha2(lowercased, 256), 1, 32))
