"""Detect the license of every file in a tree from its own notice or the nearest license file.

License-related passages are extracted from each text during the scan. Each distinct passage is then
scored against the templates by TF-IDF cosine similarity, computed with a join on shared terms.
Inheritance is resolved by joining each directory's ancestors to the directories that contain a
license file. Only built-in Spark functions are used, and the ``text`` column is never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from mensario.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from mensario.llm.skew import salted_join
from mensario.storage.scratch import stage

UNRECOGNIZED = "NOASSERTION"

# Substrings that indicate a line may be part of a license notice.
_LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "public domain",
    "permission",
    "distribut",
    "warrant",
    "liab",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
)
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?\z"
_COPYRIGHT_PATTERN = (
    r"(copyright ?(\(c\)|©|\d{4})|©).{0,120}?"
    r"(?=\. |\n|\z|all rights|licen[sc]ed|released|distributed)"
)
_WORD_PATTERN = r"\d++(?:\.\d++)?|[\p{L}\d]++"
_SENTENCE_END_PATTERN = r"""(?<=[.!?])(?<!\bv\.)["')\]]*+\s++|\n\s*\n"""
# Maximum number of consecutive lines without a keyword allowed within one notice.
_GAP_LINES = 3
_MAX_TEMPLATE_CHARS = 16 * 1024**2


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``license`` and its evidence for each row of ``doc_id``, ``path`` and ``text``.

    Paths must be relative and ``/``-separated, and start with the repository name when scanning
    several repositories. ``basis`` is ``license_file`` for a file named like LICENSE or COPYING,
    ``header`` for a file with a notice anywhere in it, and ``inherited`` for a file covered by the
    nearest license file in its own or an ancestor directory. ``evidence`` is the path of the file
    that matched, and ``similarity`` is the cosine similarity, which must be at least ``threshold``.
    If no basis applies, all four columns are null. A license file that matches no template is
    reported as ``NOASSERTION`` and overrides license files in ancestor directories.

    ``templates`` are (identifier, text) pairs. They are broadcast, so their total size is limited
    to 16 Mi characters. Terms are word unigrams and bigrams. IDF is computed over the template
    licenses, so a file's score does not depend on the other input files.

    A license takes precedence over an "all rights reserved" notice. Otherwise the most similar
    match is chosen, with ties broken by the smallest identifier and then the smallest path. A row
    with null or empty text can still inherit a license; a row without a path cannot. Duplicate rows
    get identical results.
    """
    if not 0 < sum(len(text) for _, text in templates) <= _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have from 1 to {_MAX_TEMPLATE_CHARS} characters"
        )
    scanned = stage(_extract_passages(files), "notices")
    passages = scanned.select("row", explode("passages").alias("passage"))
    matches = _find_best_matches(
        passages.select("passage").distinct(), templates, threshold
    )
    passages = passages.select("row", md5("passage").alias("digest"))
    matched_passages = salted_join(
        passages, stage(matches, "matches"), "digest", ["row"]
    )
    best_matches = matched_passages.groupBy("row").agg(F.min("match").alias("match"))

    fallback_match = when(
        col("is_license_file"), _build_match_struct(lit(UNRECOGNIZED), lit(0.0))
    )
    file_matches = scanned.drop("passages").join(best_matches, "row", "left")
    file_matches = stage(
        file_matches.withColumn("match", coalesce("match", fallback_match)), "verdicts"
    )
    inherited = stage(_resolve_inherited_licenses(file_matches), "inherited")
    return (
        salted_join(file_matches, inherited, "directory", ["row"], "left")
        .withColumn("verdict", expr("if(match IS NULL, nearest, struct(match, path))"))
        .selectExpr(
            "doc_id",
            "path",
            "verdict.match.license AS license",
            """CASE WHEN is_license_file THEN 'license_file' WHEN match IS NOT NULL THEN 'header'
                    WHEN nearest IS NOT NULL THEN 'inherited' END AS basis""",
            "verdict.path AS evidence",
            "verdict.match.similarity AS similarity",
        )
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's lowercased candidate ``passages`` and its ``directory`` as an array.

    A passage is a group of nearby lines containing license keywords. For license files, the full
    text and the first paragraph with a keyword (the title) are also passages. For other files, so
    is each line and sentence with a keyword, so that surrounding prose does not dilute a short
    notice. Sentences are split both per line and across lines, since a line break may or may not
    end a sentence.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in _LICENSE_KEYWORDS))

    normalized = files.select(
        "doc_id",
        "path",
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
        expr("filter(split(path, '/'), part -> part NOT IN ('', '.')) AS parts"),
        lower("text").alias("text"),
    )
    lines = when(has_keyword(col("text")), split("text", "\n")).otherwise(array())
    keyword_line_indices = transform(
        "lines", lambda line, index: when(has_keyword(line), index)
    )
    title = get(F.filter(split("text", r"\n\s*\n"), has_keyword), 0)
    max_line_distance = _GAP_LINES + 1
    notices_sql = rf"""zip_with(
        filter(cued, (line, i) -> coalesce(line - get(cued, i - 1) > {max_line_distance}, true)),
        filter(cued, (line, i) -> coalesce(get(cued, i + 1) - line > {max_line_distance}, true)),
        (head, tail) -> array_join(slice(lines, head + 1, tail - head + 1), '\n'))"""
    keyword_lines = transform("cued", lambda index: get("lines", index))
    texts_to_split = array_append(keyword_lines, array_join("lines", "\n"))
    sentences = flatten(
        transform(texts_to_split, lambda text: split(text, _SENTENCE_END_PATTERN))
    )
    short_passages = concat(keyword_lines, F.filter(sentences, has_keyword))
    extra_passages = when(col("is_license_file"), array("text", title)).otherwise(
        short_passages
    )
    passages = array_compact(array_union(expr(notices_sql), extra_passages))
    return (
        normalized.withColumn("lines", lines)
        .withColumn("cued", array_compact(keyword_line_indices))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            "is_license_file",
            expr("slice(parts, 1, greatest(size(parts) - 1, 0)) AS directory"),
            transform(passages, _strip_copyright_statements).alias("passages"),
        )
    )


def _strip_copyright_statements(text: Column) -> Column:
    """Remove copyright statements from ``text``.

    They do not identify the license, and they are usually the only part of a notice that varies.
    """
    return regexp_replace(text, _COPYRIGHT_PATTERN, " ")


def _compute_term_frequencies(
    df: DataFrame, text: Column | str, *keys: str
) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term`` per text."""
    words = df.select(
        *keys, regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words")
    )
    bigrams_sql = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))"
    )
    terms = words.selectExpr(
        *keys, f"explode(concat(words, array_compact({bigrams_sql}))) AS term"
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template ``term`` with its ``idf`` and ``postings`` of L2-normalized weights."""
    license_ids, texts = map(list, zip(*templates))
    template_rows = spark.sql(
        "SELECT pos AS template, get(:names, pos) AS license, lower(col) AS text"
        " FROM (SELECT posexplode(:texts))",
        {"names": license_ids, "texts": texts},
    ).coalesce(1)
    terms = _compute_term_frequencies(
        template_rows, _strip_copyright_statements(col("text")), "template", "license"
    )
    license_count = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        terms.withColumn("idf", 1 + log(len(set(license_ids)) / license_count))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("postings"))
    )


def _find_best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best ``match`` at or above ``threshold`` for each passage, keyed by ``digest``."""
    inverted_index = stage(
        _build_inverted_index(passages.sparkSession, templates), "vocabulary"
    )
    # Each passage expands roughly 1000x here, so set an explicit partition count to keep AQE from
    # coalescing partitions based on their input size.
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_passages = passages.withColumn("digest", md5("passage")).repartition(
        num_partitions, "digest"
    )
    terms = _compute_term_frequencies(hashed_passages, "passage", "digest")
    terms = terms.join(broadcast(inverted_index), "term", "left")
    # Out-of-vocabulary terms, such as project names, get the minimum IDF.
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum("squares").over(Window.partitionBy("digest")))
    similarities = (
        terms.select("digest", weight.alias("own"), posexplode_outer("postings"))
        .groupBy("digest", "col.template", "col.license")
        .agg(
            expr("sum(own * col.weight) AS product"),
            expr("sum(if(pos > 0, 0, own * own)) AS squares"),
        )
        .withColumn("similarity", F.round(col("product") / norm, 6))
    )
    match = _build_match_struct(col("license"), col("similarity"))
    candidates = similarities.filter(col("similarity") >= threshold)
    return candidates.groupBy("digest").agg(F.min(match).alias("match"))


def _build_match_struct(license_id: Column, similarity: Column) -> Column:
    """Build a struct that sorts better matches first."""
    return struct(
        license_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNIZED).alias("grants_nothing"),
        (1 - similarity).alias("distance"),
        license_id.alias("license"),
        similarity.alias("similarity"),
    )


def _resolve_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Return the match and path of the ``nearest`` license file, if any, for each ``directory``."""
    directory_licenses = file_matches.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licenses = directory_licenses.agg(
        F.min(struct("match", "path")).alias("verdict")
    )
    directories = (
        file_matches.select("directory").filter("directory IS NOT NULL").distinct()
    )
    ancestors = stage(directories, "directories").selectExpr(
        "directory", "explode(sequence(0, size(directory))) AS depth"
    )
    ancestors = ancestors.withColumn("ancestor", expr("slice(directory, 1, depth)"))
    ancestor_licenses = salted_join(
        ancestors, directory_licenses, "ancestor", ["directory"]
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("verdict", "depth").alias("nearest")
    )
