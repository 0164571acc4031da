"""Detect the license of every file in a directory tree using only built-in Spark functions.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors. A
notice can appear anywhere, so each text is matched whole, by paragraph, by sentence and by line. A
file without a notice inherits from the license file in its nearest ancestor directory.

A term's weight is (1 + ln count) * idf. The IDF is computed across licenses, so the terms that
distinguish them weigh the most, and out-of-vocabulary terms count fully against a match.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from backhaul.operators.skew import lookup
from backhaul.sources.workspace import materialize

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser))?$"
)
_SOURCE_FILE = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|sh|ts)$"
_TERM = r"\p{L}+|[0-9]+(?:\.[0-9]+)*"
# A line without letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"[.!?:]\s++(?![0-9]+\.[0-9])"
_PASSAGE_DELIMITERS = [
    _PARAGRAPH_END,
    f"{_SENTENCE_END}|{_PARAGRAPH_END}",
    r"\n|\.\s++(?![0-9])",
]


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the license and its origin for each row of ``files_df`` (doc_id, path, text).

    ``templates`` holds (license, text) pairs. A passage matches the template with the highest
    cosine similarity among those that reach ``threshold`` and share more than one term with it.
    Within a file, any license grant takes precedence over "all rights reserved"; matches are then
    ranked by TF-IDF dot product, and ties go to the license name that sorts last.

    The result has ``doc_id``, ``path``, ``license``, ``similarity``, ``license_path`` (the file
    that declares the license) and ``origin`` (``header``, ``license_file`` or ``inherited``). The
    last four are null if no license applies. A license file that matches no template is reported as
    ``NOASSERTION``, as are the files that inherit from it. Paths are split on ``/`` and must be
    prefixed with the project if the input covers multiple projects.

    Null or empty text has no notice, and a null path has no ancestors. Texts are never truncated.
    Rows with the same ID and path (compared null-safely) all get the best match found among them.
    Other columns are ignored, and empty input returns no rows.
    """
    index = _TemplateIndex.of(files_df.sparkSession, templates, threshold)
    notices_df = materialize(_find_best_notices(files_df, index, threshold))
    is_license_file = F.col("path").rlike(_LICENSE_FILE) & ~F.col("path").rlike(
        _SOURCE_FILE
    )
    unrecognized_notice = _make_notice(
        F.lit(False), F.lit(0.0), F.lit(UNRECOGNIZED), F.lit(None).cast("double")
    )
    directory_parts = F.array_remove(
        F.split(F.regexp_replace("path", "[^/]+$", ""), "/"), ""
    )
    file_keys = ["doc_id", "path"]
    file_notices_df = materialize(
        lookup(
            files_df.select(file_keys), notices_df, file_keys, match_nulls=True
        ).select(
            *file_keys,
            directory_parts.alias("directory"),
            is_license_file.alias("is_license_file"),
            F.coalesce("notice", F.when(is_license_file, unrecognized_notice)).alias(
                "own"
            ),
        )
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    return (
        lookup(
            file_notices_df, _resolve_inherited_notices(file_notices_df), ["directory"]
        )
        .withColumns({"notice": F.coalesce("own", "inherited"), "origin": origin})
        .select(
            *file_keys,
            "notice.license",
            "notice.similarity",
            "notice.license_path",
            "origin",
        )
    )


class _TemplateIndex(NamedTuple):
    """TF-IDF inverted index of the templates. Its small tables are bounded by the template list."""

    idf: DataFrame
    postings: DataFrame
    unknown_idf: float
    vocabulary: list[str]
    cues: list[str]

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
    ) -> "_TemplateIndex":
        templates_df = create_literal_df(
            spark, templates, "license string, text string"
        )
        rows = templates_df.select("license", _extract_terms(F.col("text"))).collect()
        doc_freq = Counter(
            term for _, term in {(name, t) for name, terms in rows for t in terms}
        )
        unknown_idf = 1 + math.log(1 + len({name for name, _ in rows}))
        idf = {
            term: unknown_idf - math.log(1 + count) for term, count in doc_freq.items()
        }

        postings, prefilter_terms = [], set()
        for template_id, (name, terms) in enumerate(rows):
            weights = {
                term: (1 + math.log(n)) * idf[term]
                for term, n in Counter(terms).items()
            }
            norm = math.hypot(*weights.values())
            unit_vector = {term: weight / norm for term, weight in weights.items()}
            postings += [
                (term, template_id, name, weight)
                for term, weight in unit_vector.items()
            ]
            prefilter_terms |= _select_prefilter_terms(unit_vector, idf, threshold)
        return cls(
            create_literal_df(spark, idf.items(), "term string, idf double"),
            create_literal_df(
                spark,
                postings,
                "term string, template int, license string, unit double",
            ),
            unknown_idf,
            sorted(idf),
            sorted(prefilter_terms),
        )

    def has_cue(self, terms: Column) -> Column:
        return F.exists(terms, lambda term: term.isin(self.cues))


def _select_prefilter_terms(
    unit_vector: dict[str, float], idf: dict[str, float], threshold: float
) -> set[str]:
    """Return a set of template terms such that every matching passage contains at least one.

    The excluded terms cannot reach the threshold on their own. Short words used by many licenses
    appear in almost every text, so they are excluded first.
    """
    excluded = {}
    for term in sorted(
        unit_vector, key=lambda term: (not term.isalpha(), len(term) * idf[term])
    ):
        if round(math.hypot(unit_vector[term], *excluded.values()), 9) < threshold:
            excluded[term] = unit_vector[term]
    return unit_vector.keys() - excluded.keys()


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)


def _find_candidate_passages(
    files_df: DataFrame, index: _TemplateIndex, threshold: float
) -> DataFrame:
    """Return the ``terms`` of each passage that could reach the cosine similarity threshold."""
    passages = F.concat(
        F.array("text"), *(F.split("text", sep) for sep in _PASSAGE_DELIMITERS)
    )
    known_terms = F.filter("terms", lambda term: term.isin(index.vocabulary))
    n_known, n_terms = (F.size(F.array_distinct(name)) for name in ("known", "terms"))
    # Upper bound: assume known terms are equally frequent and have the out-of-vocabulary IDF.
    max_known_norm_sq = (
        n_known * (1 + F.log(F.try_divide(F.size("known"), n_known))) ** 2
    )
    can_match = (1 - threshold**2) * max_known_norm_sq >= threshold**2 * (
        n_terms - n_known
    )
    return (
        files_df.filter(index.has_cue(_extract_terms(F.col("text"))))
        .select("doc_id", "path", F.explode(F.array_distinct(passages)).alias("text"))
        # The explode blocks predicate pushdown, so each filter does not re-tokenize the passage.
        .select(
            "doc_id",
            "path",
            F.explode(F.array(_extract_terms(F.col("text")))).alias("terms"),
        )
        .filter(index.has_cue(F.col("terms")))
        .withColumn("known", F.explode(F.array(known_terms)))
        .filter(can_match)
        .drop("known")
        .distinct()
    )


def _find_best_notices(
    files_df: DataFrame, index: _TemplateIndex, threshold: float
) -> DataFrame:
    """Return the highest-ranked ``notice`` for each file that matches a template."""
    passage_keys = ["doc_id", "path", "passage"]
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(index.unknown_idf))
    vectors_df = (
        _find_candidate_passages(files_df, index, threshold)
        .select("doc_id", "path", F.xxhash64("terms").alias("passage"), "terms")
        .repartition(*passage_keys)
        .select(*passage_keys, F.explode("terms").alias("term"))
        .groupBy(*passage_keys, "term")
        .count()
        .join(F.broadcast(index.idf), "term", "left")
        .withColumn("weight", weight)
        .withColumn(
            "norm",
            F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*passage_keys))),
        )
    )
    # Scores are rounded below so that floating-point summation order cannot break a tie.
    dot_product = F.sum(F.col("weight") * F.col("unit"))
    notice = _make_notice(
        F.col("match.license") != RIGHTS_RESERVED,
        *(F.col("match")[name] for name in ("evidence", "license", "similarity")),
    )
    return (
        vectors_df.join(F.broadcast(index.postings), "term")
        .groupBy(*passage_keys, "template", "license")
        .agg(
            F.round(dot_product / F.max("norm"), 9).alias("similarity"),
            F.round(dot_product, 9).alias("evidence"),
            F.count("*").alias("shared_terms"),
        )
        .filter((F.col("similarity") >= threshold) & (F.col("shared_terms") > 1))
        .groupBy(*passage_keys)
        .agg(F.max(F.struct("similarity", "evidence", "license")).alias("match"))
        .groupBy("doc_id", "path")
        .agg(F.max(notice).alias("notice"))
    )


def _make_notice(
    is_grant: Column, score: Column, license_id: Column, similarity: Column
) -> Column:
    """Build a license notice struct, with fields ordered so that ``max`` picks the best notice."""
    return F.struct(
        is_grant.alias("grants"),
        score.alias("evidence"),
        license_id.alias("license"),
        similarity.alias("similarity"),
        F.col("path").alias("license_path"),
    )


def _resolve_inherited_notices(file_notices_df: DataFrame) -> DataFrame:
    """Map each ``directory`` to the notice ``inherited`` from its nearest license file, if any."""
    directory_notices_df = (
        file_notices_df.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max("own").alias("notice"))
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    directories_df = file_notices_df.select("directory").dropna().distinct()
    ancestors_df = directories_df.withColumn("ancestor", F.explode(ancestors))
    return (
        lookup(ancestors_df, directory_notices_df, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(F.max_by("notice", F.size("ancestor")).alias("inherited"))
    )
