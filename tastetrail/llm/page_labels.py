"""Propagate document labels to web pages with matching content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    regexp_replace,
    replace,
    substring_index,
    xxhash64,
)

from tastetrail.llm.columns import text_or_empty
from tastetrail.llm.skew import salted_join
from tastetrail.session import checkpoint

# HTML entities to unescape. The ampersand must come last to avoid double unescaping.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``bad`` for each page whose article, excluding the headline, matches a labelled document.

    Page and document ids are unrelated, so the join key is a hash of the text without line breaks. A text is bad
    if any of its labels marks it as low quality or toxic. Empty texts and all-null labels are ignored.
    """
    article = substring_index(
        substring_index(text_or_empty("html"), "</article>", 1), "</h1>", -1
    )
    text = regexp_replace(article, "<[^<>]*>", "")
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    page_hashes = checkpoint(pages.select("url", _fingerprint(text).alias("content")))

    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_hashes = docs.where("text != ''").select(
        "doc_id", _fingerprint(col("text")).alias("content")
    )
    labelled = doc_hashes.join(
        labels.select("doc_id", is_bad.alias("bad")).dropna(), "doc_id"
    )
    content_labels = labelled.groupBy("content").agg(F.max("bad").alias("bad"))
    return salted_join(page_hashes, content_labels, "content", "url").select(
        "url", "bad"
    )


def _fingerprint(text: Column) -> Column:
    return xxhash64(replace(text, lit("\n"), lit("")))
