"""Phrase and proximity search over a positional inverted index.

The index is a table of postings. Candidate start positions come from the posting list of a phrase's
rarest term, minus that term's offset in the phrase. They are intersected with the postings of the
second rarest term, and the few remaining candidates with those of all other terms. The long posting
lists of common words are therefore always joined with document and position in the join key, which
avoids skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.corpus import texts
from pricewright.plans.joins import lookup, prefilter_by_keys
from pricewright.plans.staging import Stage, materialize, staging_area

# One or more ASCII letters, digits or non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_CANDIDATE_KEY = ["phrase_id", "doc_id", "origin"]


def terms(text: Column | str) -> Column:
    """Tokenize text into index terms, lowercasing A-Z and dropping ASCII punctuation."""
    return F.transform(_tokenize(text), _normalize_term)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return the ``term``, ``doc_id`` and zero-based ``position`` of every token.

    Persist the result before searching it.
    """
    tokens = texts(docs).select(
        "doc_id", F.posexplode(_tokenize("text")).alias("position", "word")
    )
    return tokens.select(
        _normalize_term(F.col("word")).alias("term"), "doc_id", "position"
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find where each phrase's ``terms`` occur in order, with at most ``slop`` intervening words.

    Returns ``phrase_id``, ``doc_id``, the ``start`` and exclusive ``end`` of the shortest match at
    each start, and its number of ``gaps`` (0 for an exact match). ``phrases`` must have one row per
    ``phrase_id``. A phrase without terms has no matches.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    with staging_area(index.sparkSession) as stage:
        query_terms = _rank_terms_by_rarity(index, phrases, stage)
        rarest_terms = query_terms.filter("rarity = 1").select(
            "term", "phrase_id", "offset"
        )
        candidates = lookup(index, rarest_terms, "term", spread_by="doc_id").selectExpr(
            "phrase_id", "doc_id", "position - offset AS origin"
        )
        second_term_hits = _intersect_postings(
            index, candidates, query_terms.filter("rarity = least(2, length)"), slop
        )
        pruned_candidates = stage(second_term_hits.select(*_CANDIDATE_KEY).distinct())
        term_hits = _intersect_postings(
            prefilter_by_keys(index, pruned_candidates, "doc_id"),
            pruned_candidates,
            query_terms,
            slop,
        )
        return materialize(_complete_matches(term_hits, slop))


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase A-Z only. ``translate`` is slow, so it is applied only to words that may need it."""
    return (
        F.when(F.lower(word) == word, word)
        .when(F.octet_length(word) == F.length(word), F.lower(word))
        .otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))
    )


def _rank_terms_by_rarity(
    index: DataFrame, phrases: DataFrame, stage: Stage
) -> DataFrame:
    """Return each phrase's terms and offsets, ranked by ascending posting list length."""
    query_terms = phrases.selectExpr(
        "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    term_counts = stage(
        prefilter_by_keys(index, query_terms, "term").groupBy("term").count()
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    terms_with_counts = lookup(
        query_terms, term_counts, "term", spread_by="phrase_id", how="left"
    )
    return stage(
        terms_with_counts.withColumn("rarity", F.row_number().over(rarity_window)).drop(
            "count"
        )
    )


def _intersect_postings(
    index: DataFrame, candidates: DataFrame, query_terms: DataFrame, slop: int
) -> DataFrame:
    """Join candidates to query term postings, with each hit's ``shift`` from its expected position."""
    probe_positions = (
        lookup(candidates, query_terms, "phrase_id", spread_by="doc_id")
        .selectExpr("*", f"explode(sequence({-slop}, {slop})) AS shift")
        .selectExpr("*", "origin + offset + shift AS position")
    )
    return probe_positions.join(
        prefilter_by_keys(index, query_terms, "term"), ["doc_id", "position", "term"]
    )


def _complete_matches(term_hits: DataFrame, slop: int) -> DataFrame:
    """Assemble term hits into phrase matches.

    Terms are in order when their shifts are non-decreasing, and choosing the smallest valid shift
    for each term gives the shortest match.
    """
    min_shift = (
        "array_min(filter(hits, hit -> hit.offset = n AND hit.shift >= reached).shift)"
    )
    last_shift = (
        f"aggregate(sequence(0, length - 1), first_shift, (reached, n) -> {min_shift})"
    )
    return (
        term_hits.groupBy(*_CANDIDATE_KEY, "length")
        .agg(F.collect_set(F.struct("offset", "shift")).alias("hits"))
        .filter("size(hits) >= length")
        .selectExpr(
            "*", "explode(filter(hits, hit -> hit.offset = 0).shift) AS first_shift"
        )
        .selectExpr(
            "*", "origin + first_shift AS start", f"{last_shift} - first_shift AS gaps"
        )
        .filter(f"gaps <= {slop}")
        .selectExpr(
            "phrase_id", "doc_id", "start", "start + length + gaps AS end", "gaps"
        )
        .distinct()
    )
