"""Remove boilerplate lines that repeat across too many pages of the same site.

A menu or footer is common on its site and rare elsewhere, so frequencies are computed per host.
Only line hashes are counted and joined, and each text is shuffled once, by page key. Only built-in
Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup
from tillwise.workspace import stage

# HTML elements that start a new line of text.
BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dt figcaption footer form h[1-6] header hr li main "
    "nav ol p pre section table td th title tr ul"
).split()
# The most common HTML entities. The ampersand is decoded last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_HIDDEN_HTML_PATTERN = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
_LINE_BREAK_PATTERN = (
    rf"(?is)<(?:{_HIDDEN_HTML_PATTERN}|/?(?:{'|'.join(BLOCK_ELEMENTS)})\b[^<>]*>)"
)
_OTHER_TAG_PATTERN = r"<[!/?A-Za-z][^<>]*>"
_WHITESPACE_CHARS = " \t\r"


def remove_boilerplate(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    text_col: str = "text",
    *,
    max_ratio: float = 0.5,
    min_pages: int = 2,
) -> DataFrame:
    """Return each input row's id, ``host``, cleaned ``text``, ``n_lines`` and ``n_dropped``.

    A line is dropped from all of a host's pages if the fraction of them that contain it exceeds
    ``max_ratio``. It must also appear on at least ``min_pages`` pages; otherwise a single-page host
    would lose all its text. Lines are compared after trimming whitespace, and blank lines are never
    dropped.

    Null text stays null and, like empty text, has no lines but counts as a page. Pages without a
    host are unchanged. Rows with the same id, URL and text count as one page and get the same
    result; ids need not be unique or non-null. Long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    keyed = pages.select(
        F.col(id_col).alias("id"),
        F.xxhash64(id_col).alias("page"),
        F.xxhash64(url_col, text_col).alias("version"),
        extract_host(url_col).alias("host"),
        F.col(text_col).alias("text"),
    )
    text = F.col("text")
    page_keys = ["page", "version"]
    lines = F.when(F.octet_length(text) > 0, F.split(text, "\n")).otherwise(F.array())

    def hash_line(line: Column) -> Column:
        return F.nullif(
            F.xxhash64(F.btrim(line, F.lit(_WHITESPACE_CHARS))), F.xxhash64(F.lit(""))
        )

    host_hash = F.xxhash64("host").alias("site")
    hashes = keyed.dropna(subset="host").select(
        *page_keys, host_hash, F.transform(lines, hash_line)
    )
    hashed_pages = stage(hashes.toDF(*page_keys, "site", "lines").distinct())
    exploded = hashed_pages.select(
        *page_keys, "site", F.posexplode("lines").alias("position", "line")
    )
    boilerplate = _find_boilerplate(hashed_pages, max_ratio, min_pages)
    matches = lookup(
        exploded.dropna(subset="line"), boilerplate, ["site", "line"], "left_semi"
    )
    positions = matches.groupBy(*page_keys).agg(
        F.collect_list("position").alias("dropped")
    )

    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_positions = F.array_except(
        F.transform("lines", lambda _, position: position), dropped_positions
    )
    cleaned = F.array_join(
        F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
    )
    joined = keyed.join(positions.hint("shuffle_hash"), page_keys, "left").withColumn(
        "lines", lines
    )
    return joined.select(
        F.col("id").alias(id_col),
        "host",
        F.when(text.isNotNull(), cleaned).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(dropped_positions).cast("bigint").alias("n_dropped"),
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract text from HTML, one line per block element, dropping scripts, styles and comments."""
    stripped = F.regexp_replace(
        F.regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _OTHER_TAG_PATTERN, ""
    )

    def decode_line(line: Column) -> Column:
        decoded = line
        for entity, character in ENTITIES.items():
            decoded = F.replace(decoded, F.lit(entity), F.lit(character))
        return F.btrim(
            F.when(line.contains("&"), decoded).otherwise(line),
            F.lit(_WHITESPACE_CHARS),
        )

    return F.array_join(
        F.array_remove(F.transform(F.split(stripped, "\n"), decode_line), ""), "\n"
    )


def _find_boilerplate(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes of boilerplate, pre-aggregating counts per task."""
    site_totals = stage(
        hashed_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    )
    distinct_page_lines = hashed_pages.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    )
    counts = (
        distinct_page_lines.dropna()
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
    )
    candidates = lookup(
        counts.filter(F.col("pages") >= min_pages),
        site_totals,
        ["site"],
        keys_like=hashed_pages,
    )
    is_boilerplate = F.col("pages") / F.col("site_pages") > max_ratio
    return stage(candidates.filter(is_boilerplate).select("site", "line"))
