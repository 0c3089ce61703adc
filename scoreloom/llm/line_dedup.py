"""Remove boilerplate lines repeated across a site's pages, using only DataFrame expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scoreloom.operators.joins import broadcast_if_small, lookup
from scoreloom.sources.files import checkpoint_to_shared_storage


def remove_boilerplate(
    docs: DataFrame,
    host: Column,
    max_share: float = 0.05,
    min_pages: int = 3,
    count_as: str | None = None,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_share` of the host's pages.

    All rows and columns are preserved. Lines are split on line feeds and compared after trimming spaces, tabs and
    carriage returns. A line counts once per page and must appear on at least `min_pages` pages to be removed, so
    small hosts do not lose all their content. Blank lines are kept. `count_as` names an output column for the
    number of removed lines, overwriting any existing column of that name.

    Every row counts as a page, including duplicates and rows without text. With `copies_count_once`, a host's rows
    with identical lines count as one page in all counts, so heavily duplicated text is not treated as boilerplate.
    Null and empty hosts are grouped together. Null text stays null, and text that is all boilerplate becomes empty.
    """
    site = coalesce(host.cast("string"), lit("")).alias("site")
    pages = docs.select(struct("*").alias("page"), site)
    lines = split("page.text", "\n")

    # Add a blank line to every page as a sentinel. Its count is the page total, so one scan yields both counts.
    blank_hash = _hash_line(lit(""))
    line_hashes = array_union(
        coalesce(transform(lines, _hash_line), array()), array(blank_hash)
    )
    hashed_pages = pages.select("site", line_hashes.alias("keys"))
    if copies_count_once:
        hashed_pages = hashed_pages.distinct()
    frequent_lines = checkpoint_to_shared_storage(
        # A plain explode would add a filter on the array size, hashing every line twice.
        hashed_pages.select("site", explode_outer("keys").alias("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    site_counts = frequent_lines.filter(col("line") == blank_hash).select(
        "site", col("pages").alias("site_pages")
    )
    boilerplate = (
        lookup(frequent_lines.filter(col("line") != blank_hash), site_counts, ["site"])
        .filter(col("pages") / col("site_pages") > max_share)
        .groupBy("site")
        # The array size is bounded by the site's mean lines per page divided by `max_share`, regardless of site size.
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )
    cleaned = (
        _salted_join_by_site(pages, boilerplate, site_counts)
        .withColumn("lines", lines)
        .withColumn(
            "goes",
            transform(
                transform("lines", _hash_line),
                lambda key: _sorted_array_contains("boilerplate", key),
            ),
        )
        .withColumn(
            "kept",
            array_compact(
                zip_with(
                    "lines",
                    "goes",
                    lambda line, is_boilerplate: when(~is_boilerplate, line),
                )
            ),
        )
    )
    page = col("page").withField("text", array_join("kept", "\n"))
    if count_as:
        page = page.withField(
            count_as, coalesce(array_size("lines") - array_size("kept"), lit(0))
        )
    return cleaned.select(page.alias("page")).select("page.*")


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _sorted_array_contains(array_col: str, key: Column) -> Column:
    """Binary search an ascending array. `array_contains` would take quadratic time on copies of a very long page."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(array_col, next_index) <= key, next_index).otherwise(index)

    exponents = sequence(log2(array_size(array_col)).cast("int"), lit(0), lit(-1))
    return get(array_col, aggregate(exponents, lit(0), advance)).eqNullSafe(key)


def _salted_join_by_site(
    pages: DataFrame, boilerplate: DataFrame, site_counts: DataFrame
) -> DataFrame:
    """Join pages to their site's boilerplate, salting each site in proportion to its page count to avoid skew.

    The sites that need multiple salts are fewer than the shuffle partitions, so their table is broadcast.
    """
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_pages = site_counts.agg(F.sum("site_pages")).first()[0] or 1
    partitions_per_site = ceil(col("site_pages") * num_partitions / total_pages)
    large_sites = broadcast(
        site_counts.select("site", partitions_per_site.alias("salts")).filter(
            col("salts") > 1
        )
    )
    num_salts = coalesce("salts", lit(1))
    salted_boilerplate = boilerplate.join(large_sites, "site", "left").select(
        "site", "boilerplate", explode(sequence(lit(0), num_salts - 1)).alias("salt")
    )
    salt = when(
        num_salts > 1, pmod(xxhash64("page.doc_id", "page.text"), num_salts)
    ).otherwise(0)
    salted_pages = pages.join(large_sites, "site", "left").withColumn("salt", salt)
    row_bytes = 64 + octet_length("site") + 8 * size("boilerplate")
    return salted_pages.join(
        broadcast_if_small(salted_boilerplate, row_bytes), ["site", "salt"], "left"
    )
