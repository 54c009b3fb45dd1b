"""Detect the license of every file in a collection of repositories.

License files, and the notices in all files, are converted to sparse TF-IDF vectors of unigrams and bigrams. An upper
bound on cosine similarity prunes ordinary prose during the scan. The remaining texts are joined to the templates on
their terms to compute the similarity, and each distinct text is scored once however many files contain it. A file
without its own license inherits from the nearest ancestor directory that has a license file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cropmart.llm.batches import (
    Batches,
    split_batches_by_size,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from cropmart.llm.corpus import text_or_empty
from cropmart.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNRECOGNISED
from cropmart.operators.joins import join_lookup
from cropmart.storage.scratch import materialize

LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9]+([-.][0-9]+)*)?(\.(txt|md|rst|lesser|apache|bsd|mit))?\z"
TOKEN_PATTERN = r"[0-9]+\.[0-9]+|[\p{L}\p{N}]+"
# Runs of tokens separated by single spaces, which are much cheaper to extract than individual tokens.
PHRASE_PATTERN = f"(?:{TOKEN_PATTERN})(?: (?:{TOKEN_PATTERN}))*+"
SENTENCE_END_PATTERN = r"\s(?<=[.!?]\s)"
NUMBER_PATTERN = r"^[0-9.]+$"
# Nearly every line of a license header contains one of these stems.
LEGAL_STEMS = (
    "licen right permi warrant distribut condition software provided endorse contributor liab damages released cc0"
).split()
SLICE_BYTES = 256 << 10


def _select_prefilter_terms(postings: DataFrame, min_cosine: float) -> list[str]:
    """Select unigrams and bigrams such that a text without a legal stem needs at least one to reach ``min_cosine``.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared terms. Each
    template's shortest and most common terms are therefore skipped while their norm stays below ``min_cosine``.
    """
    terms = postings.filter(~col("term").rlike("|".join(LEGAL_STEMS)))
    least_selective_first = Window.partitionBy("template", "license").orderBy(
        col("idf") * length("term"), "term"
    )
    cumulative_norm = F.round(
        sqrt(F.sum(F.pow("unit", 2)).over(least_selective_first)), 9
    )
    term_bounds = terms.select("term", "idf", inline("postings")).withColumn(
        "reach", cumulative_norm
    )
    return sorted(
        {
            term
            for (term,) in term_bounds.filter(col("reach") >= min_cosine)
            .select("term")
            .collect()
        }
    )


def _extract_candidate_notices(
    df: DataFrame, prefilter_terms: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with ``notices``, which holds one normalized candidate notice per line.

    Candidates are the lines and blocks of lines containing a legal stem or one of ``prefilter_terms``, their
    sentences, and all multiline sentences. A license file also contributes its full text and each paragraph. A block
    spans gaps of one non-matching line and includes the line that completes its last sentence. Blocks may occur
    anywhere, since notices also appear at the end of a file.
    """

    def has_legal_stem(text: str) -> str:
        return (
            "("
            + " OR ".join(f"contains({text}, '{stem}')" for stem in LEGAL_STEMS)
            + ")"
        )

    def may_match(text: str) -> str:
        terms = "', '".join(prefilter_terms)
        first_words = "', '".join(
            sorted({term.split(" ")[0] for term in prefilter_terms})
        )
        bigram = "concat(word, ' ', get(words, place + 1))"
        is_prefilter_term = f"word IN ('{first_words}') AND (word IN ('{terms}') OR {bigram} IN ('{terms}'))"
        has_term = (
            f"words -> size(filter(words, (word, place) -> {is_prefilter_term})) > 0"
        )
        words = f"split(array_join(regexp_extract_all({text}, r'{PHRASE_PATTERN}', 0), ' '), ' ')"
        return f"({has_legal_stem(text)} OR exists(array({words}), {has_term}))"

    def split_sentences(block: Column) -> Column:
        # Split both ways, since a line break may either end a notice or just wrap it.
        return concat(
            split(block, SENTENCE_END_PATTERN),
            split(block, rf"\n|{SENTENCE_END_PATTERN}"),
        )

    def extract_blocks(flags_col: str) -> Column:
        continues_sentence = r"get(lines, at - 1) NOT RLIKE r'[.!?][\s*/]*+$'"
        in_block = f"{flags_col}[at] OR (get({flags_col}, at - 1) AND (get({flags_col}, at + 1) OR {continues_sentence}))"
        masked_lines = expr(
            rf"transform(lines, (line, at) -> if({in_block}, line, '\f'))"
        )
        return split(array_join(masked_lines, "\n"), "\f")

    return (
        df.withColumn("text", lower("text"))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]")),
        )
        .withColumn(
            "legal", expr(f"transform(lines, line -> {has_legal_stem('line')})")
        )
        .withColumn("possible", expr(f"transform(lines, line -> {may_match('line')})"))
        # Also keep legal-stem blocks on their own, so an adjacent line with an incidental term cannot dilute them.
        .withColumn(
            "blocks", array_union(extract_blocks("legal"), extract_blocks("possible"))
        )
        .withColumn(
            "blocks",
            array_union("blocks", expr("filter(lines, (line, at) -> possible[at])")),
        )
        .withColumn("sentences", flatten(transform("blocks", split_sentences)))
        .withColumn(
            "wrapped",
            F.filter(
                split("text", SENTENCE_END_PATTERN),
                lambda sentence: sentence.contains("\n"),
            ),
        )
        .withColumn(
            "whole",
            expr(
                r"if(is_license_file, array_append(split(text, r'\n\s*\n'), text), array())"
            ),
        )
        .withColumn(
            "pieces", array_distinct(concat("blocks", "sentences", "wrapped", "whole"))
        )
        .withColumn(
            "notices",
            array_join(array_distinct(transform("pieces", _normalize_text)), "\n"),
        )
        .drop(
            "text",
            "lines",
            "legal",
            "possible",
            "blocks",
            "sentences",
            "wrapped",
            "pieces",
            "whole",
        )
    )


def _prune_notices(
    df: DataFrame, postings: DataFrame, unseen_idf: float, min_cosine: float
) -> DataFrame:
    """Split ``notices`` into an array, dropping candidates whose similarity upper bound is below ``min_cosine``."""
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = postings.select(
        "term", "idf", array_max("postings.unit").alias("unit")
    ).toArrow()
    prune_batches = partial(
        _prune_notice_batches,
        vocabulary=vocabulary,
        unseen_idf=unseen_idf,
        min_cosine=min_cosine,
    )
    return df.mapInArrow(
        prune_batches,
        df.withColumn("notices", split("notices", "\n")).schema.toNullable(),
    )


def _prune_notice_batches(
    batches: Batches, vocabulary: pa.Table, unseen_idf: float, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "notices", SLICE_BYTES):
        notices = pc.split_pattern(batch["notices"], "\n")
        # The tolerance accounts for rounding of the cosine similarities.
        keep_mask = (
            _cosine_upper_bounds(notices.values, vocabulary, unseen_idf)
            >= min_cosine - 1e-6
        )
        candidates = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[notices.offsets],
            notices.values.filter(keep_mask),
        )
        yield batch.set_column(
            batch.schema.get_field_index("notices"), "notices", candidates
        )


def _cosine_upper_bounds(
    wordings: pa.Array, vocabulary: pa.Table, unseen_idf: float
) -> np.ndarray:
    """Return an upper bound on each text's cosine similarity to any template.

    The dot product with a template is bounded both by the norm of the text's vector restricted to ``vocabulary``, and
    by its dot product with the maximum ``unit`` weight of every term.
    """
    word_lists = pc.split_pattern(wordings, " ")
    words = word_lists.values
    parent_indices = pc.list_parent_indices(word_lists).to_numpy()
    same_text = parent_indices[:-1] == parent_indices[1:]
    bigrams = pc.binary_join_element_wise(
        words[:-1], words[1:], pa.scalar(" ", words.type)
    ).filter(same_text)
    terms = pa.concat_arrays([words, bigrams]).dictionary_encode()
    flat_indices = (
        np.concatenate([parent_indices, parent_indices[1:][same_text]])
        * len(terms.dictionary)
        + terms.indices.to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, term_indices = np.divmod(flat_indices, len(terms.dictionary))

    vocab_indices = pc.index_in(terms.dictionary, vocabulary["term"])
    idf, unit = (
        vocabulary[name].take(vocab_indices).fill_null(0).to_numpy()[term_indices]
        for name in ("idf", "unit")
    )
    weight = (1 + np.log(counts)) * np.where(unit > 0, idf, unseen_idf)
    in_vocab_norm, norm = (
        np.sqrt(np.bincount(text_indices, values**2))
        for values in (weight * (unit > 0), weight)
    )
    return np.minimum(in_vocab_norm, np.bincount(text_indices, weight * unit)) / norm


def _normalize_text(text: Column) -> Column:
    """Reduce text to lower-case words and version numbers, removing comment markers, punctuation and line breaks."""
    return array_join(regexp_extract_all(lower(text), lit(PHRASE_PATTERN), 0), " ")


def _term_frequencies(wordings: DataFrame) -> DataFrame:
    """Return one row per ``wording`` hash and ``term``, with the log-scaled term frequency ``tf``."""
    words = wordings.select(
        xxhash64("wording").alias("wording"), split("wording", " ").alias("words")
    )
    bigrams = "transform(slice(words, 2, size(words)), (word, at) -> concat(words[at], ' ', word))"
    terms = words.selectExpr("wording", f"explode(concat(words, {bigrams})) AS term")
    return terms.groupBy("wording", "term").agg((1 + log(count("*"))).alias("tf"))


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index: each term's ``idf`` and, per template, the normalized weight and numeric term count."""
    template_table = pa.table(
        {
            "license": [name for name, _ in templates],
            "text": [text for _, text in templates],
        }
    )
    texts = spark.createDataFrame(template_table, "license string, text string")
    wordings = texts.select(
        "license", _normalize_text(col("text")).alias("wording")
    ).distinct()
    doc_freq = count("*").over(Window.partitionBy("term"))
    weight = col("tf") * col("idf")
    return (
        _term_frequencies(wordings.select("wording").distinct())
        .withColumn("idf", 1 + log((1 + len(templates)) / (1 + doc_freq)))
        .withColumn(
            "unit",
            weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("wording"))),
        )
        .withColumn(
            "numbers",
            count_if(col("term").rlike(NUMBER_PATTERN)).over(
                Window.partitionBy("wording")
            ),
        )
        .join(wordings.withColumn("wording", xxhash64("wording")), "wording")
        .groupBy("term", "idf")
        .agg(
            expr(
                "collect_list(struct(wording AS template, license, numbers, unit)) AS postings"
            )
        )
    )


def _unseen_idf(templates: Sequence[tuple[str, str]]) -> float:
    return 1 + math.log(1 + len(templates))


def _best(match: Column | str = "match") -> Column:
    return F.max(match).alias("match")


def match_wordings(
    wordings: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best template match, if any, for each distinct ``wording``, keyed by its hash.

    ``match`` is a struct that ranks license grants above a bare "all rights reserved", then by cosine similarity, then
    by name. Out-of-vocabulary terms get the highest IDF, so prose that only mentions a license does not match it.
    ``same_version`` indicates whether the text contains every number in the template.
    """
    # The templates are an in-memory list on the driver, which bounds the broadcast size.
    postings = broadcast(_build_postings(wordings.sparkSession, templates))
    weight = col("tf") * coalesce("idf", lit(_unseen_idf(templates)))
    vectors = (
        _term_frequencies(wordings.distinct())
        .join(postings, "term", "left")
        .withColumn("weight", weight)
    )
    norms = vectors.groupBy("wording").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    dot_products = (
        vectors.withColumn("is_number", col("term").rlike(NUMBER_PATTERN))
        .select("wording", "weight", "is_number", inline("postings"))
        .groupBy("wording", "template", "license", "numbers")
        .agg(
            expr("sum(weight * unit) AS product"),
            expr("count_if(is_number) = numbers AS same_version"),
        )
    )
    similarities = dot_products.join(norms, "wording").withColumn(
        "cosine", F.round(col("product") / col("norm"), 9)
    )
    match = struct(
        (col("license") != RIGHTS_RESERVED).alias("grants"),
        "cosine",
        "license",
        "same_version",
    )
    return (
        similarities.filter(col("cosine") >= min_cosine)
        .groupBy("wording")
        .agg(_best(match))
    )


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Resolve ``inherited`` (best match, its path, all licenses) per ``directory`` from the nearest license files."""
    file_licenses = files.filter("is_license_file").withColumn(
        "named", explode("licenses")
    )
    inherited = F.max(struct("match", "path")).withField(
        "licenses", sort_array(collect_set("named"))
    )
    directory_licenses = file_licenses.groupBy(col("directory").alias("ancestor")).agg(
        inherited.alias("inherited")
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(1), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, "depth"))
    )
    by_directory = join_lookup(ancestors, directory_licenses, ["ancestor"]).groupBy(
        "directory"
    )
    return by_directory.agg(max_by("inherited", "depth").alias("inherited"))


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
    confident_cosine: float = 0.9,
) -> DataFrame:
    """Return ``license``, ``cosine`` and ``origin`` for each row of ``doc_id``, ``repo``, ``path`` and ``text``.

    ``origin`` is ``license_file``, ``header``, ``inherited`` or ``none``, and ``license_path`` is the file that
    declares the license. A license file that matches no template is ``NOASSERTION``, and still blocks inheritance from
    parent directories. A header that only reserves rights is treated as its own license. If a file has several
    notices, or a directory has several license files, the best match is used. To preserve dual licensing, ``licenses``
    also lists every other grant that reaches ``confident_cosine`` with a matching version. An inheriting file gets the
    licenses of all license files in the directory it inherits from. If ``same_version`` is false, the notice is
    missing a number from its closest template, so it may refer to another version of that license.

    Null texts and paths are treated as empty, and a null repository as a separate repository. Long texts are not
    truncated. Duplicate rows and null ids are preserved. Other columns are ignored, and an empty table gives an empty
    result.
    """
    path_segments = F.filter(
        split(text_or_empty("path"), r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )
    parsed_files = files.select(
        "doc_id",
        "repo",
        "path",
        text_or_empty().alias("text"),
        path_segments.alias("steps"),
    ).withColumns(
        {
            "row": monotonically_increasing_id(),
            "directory": expr(
                "slice(concat(array(string(repo)), steps), 1, greatest(size(steps), 1))"
            ),
            "is_license_file": coalesce(
                try_element_at("steps", lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
            ),
        }
    )
    postings = _build_postings(files.sparkSession, templates)
    candidates = _extract_candidate_notices(
        parsed_files.drop("steps"), _select_prefilter_terms(postings, min_cosine)
    )
    file_notices = materialize(
        _prune_notices(candidates, postings, _unseen_idf(templates), min_cosine),
        "notices",
    )
    notices = file_notices.select("row", explode("notices").alias("wording"))
    matches = match_wordings(notices.select("wording"), templates, min_cosine)
    notice_matches = join_lookup(
        notices.withColumn("wording", xxhash64("wording")), matches, ["wording"]
    )
    is_confident = (
        col("match.grants")
        & col("match.same_version")
        & (col("match.cosine") >= confident_cosine)
    )
    confident_licenses = collect_set(when(is_confident, col("match.license")))
    file_matches = materialize(
        notice_matches.groupBy("row").agg(_best(), confident_licenses.alias("sure")),
        "matches",
    )
    all_licenses = f"sort_array(array_union(array(coalesce(match.license, '{UNRECOGNISED}')), coalesce(sure, array())))"
    scanned = (
        file_notices.drop("notices")
        .join(file_matches, "row", "left")
        .withColumn("licenses", expr(all_licenses))
    )

    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("match").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = join_lookup(
        scanned, _nearest_license_files(scanned), ["directory"], "left"
    ).withColumn("origin", origin)
    effective_license = expr(
        "if(origin IN ('license_file', 'header'), struct(match, path, licenses), inherited)"
    )
    return resolved.withColumn("stated", effective_license).selectExpr(
        "doc_id",
        "repo",
        "path",
        f"if(origin = 'none', null, coalesce(stated.match.license, '{UNRECOGNISED}')) AS license",
        "stated.match.cosine",
        "origin",
        "stated.path AS license_path",
        "coalesce(stated.licenses, array()) AS licenses",
        "stated.match.same_version",
    )
